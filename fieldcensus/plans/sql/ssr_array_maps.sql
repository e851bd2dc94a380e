-- booking_messages.ssr: every key over the non-null maps of the witness array; the last element holding a key gives its value.
WITH t AS (SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, ssr FROM booking_messages) WHERE pos < 100),
w AS (SELECT ssr AS a FROM t WHERE ssr IS NOT NULL ORDER BY pos LIMIT 1),
el AS (SELECT generate_subscripts(a, 1) AS i, unnest(a) AS m FROM w WHERE a[1] IS NOT NULL),
e AS (SELECT i, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v FROM el WHERE m IS NOT NULL),
last AS (SELECT k, max(i) AS i FROM e GROUP BY k)
SELECT '.ssr' AS name, '' AS parent, '' AS SAMPLE_DATA, 'ArrayType(MapType(StringType,StringType,true),true)' AS DATA_TYPE
UNION ALL
SELECT '.ssr.' || e.k, 'ssr', coalesce(e.v, ''), 'StringType' FROM e JOIN last ON e.k = last.k AND e.i = last.i
