-- Every key of booking_messages.extras: first non-null value and first position holding it.
WITH t AS (SELECT row_number() OVER () - 1 AS pos, extras FROM booking_messages),
e AS (
  SELECT pos, unnest(map_keys(extras)) AS k, unnest(map_values(extras)) AS v
  FROM t WHERE extras IS NOT NULL
)
SELECT '.extras.' || k AS name,
       'extras' AS parent,
       coalesce(arg_min(v, pos) FILTER (WHERE v IS NOT NULL), '') AS SAMPLE_DATA,
       'StringType' AS DATA_TYPE,
       min(pos) AS first_pos
FROM e
GROUP BY k
