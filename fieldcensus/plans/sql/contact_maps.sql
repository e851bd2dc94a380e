-- Container rows of contactPhone and contactMail plus the keys of each one's witness map.
WITH w AS (
  SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, contactPhone, contactMail FROM booking_messages)
  WHERE pos < 100
),
p AS (SELECT contactPhone AS m FROM w WHERE contactPhone IS NOT NULL ORDER BY pos LIMIT 1),
q AS (SELECT contactMail AS m FROM w WHERE contactMail IS NOT NULL ORDER BY pos LIMIT 1)
SELECT '.contactPhone' AS name, '' AS parent, '' AS SAMPLE_DATA, 'MapType(StringType,StringType,true)' AS DATA_TYPE
UNION ALL
SELECT '.contactPhone.' || k, 'contactPhone', coalesce(v, ''), 'StringType'
FROM (SELECT unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v FROM p)
UNION ALL
SELECT '.contactMail', '', '', 'MapType(StringType,StringType,true)'
UNION ALL
SELECT '.contactMail.' || k, 'contactMail', coalesce(v, ''), 'StringType'
FROM (SELECT unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v FROM q)
