-- Container rows of legs and remarks plus an element row holding each witness's non-null first element.
WITH w AS (
  SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, legs, remarks FROM booking_messages)
  WHERE pos < 100
),
a AS (SELECT legs AS x FROM w WHERE legs IS NOT NULL ORDER BY pos LIMIT 1),
b AS (SELECT remarks AS x FROM w WHERE remarks IS NOT NULL ORDER BY pos LIMIT 1)
SELECT '.legs' AS name, '' AS parent, '' AS SAMPLE_DATA, 'ArrayType(StringType,true)' AS DATA_TYPE
UNION ALL
SELECT '.legs', 'legs', x[1], 'StringType' FROM a WHERE x[1] IS NOT NULL
UNION ALL
SELECT '.remarks', '', '', 'ArrayType(StringType,true)'
UNION ALL
SELECT '.remarks', 'remarks', x[1], 'StringType' FROM b WHERE x[1] IS NOT NULL
