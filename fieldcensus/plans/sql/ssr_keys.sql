-- Every key of the maps inside booking_messages.ssr: first non-null value by row, then element.
WITH t AS (SELECT row_number() OVER () - 1 AS pos, ssr FROM booking_messages),
el AS (
  SELECT pos, generate_subscripts(ssr, 1) AS i, unnest(ssr) AS m
  FROM t WHERE ssr IS NOT NULL
),
e AS (
  SELECT pos, i, unnest(map_keys(m)) AS k, unnest(map_values(m)) AS v
  FROM el WHERE m IS NOT NULL
)
SELECT '.ssr.' || k AS name,
       'ssr' AS parent,
       coalesce(arg_min(v, pos::BIGINT * 1000000 + i) FILTER (WHERE v IS NOT NULL), '') AS SAMPLE_DATA,
       'StringType' AS DATA_TYPE
FROM e
GROUP BY k
