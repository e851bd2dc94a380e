-- Witness of birthYear and seatNum in the first 100 rows of booking_messages.
WITH w AS (
  SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, * FROM booking_messages) WHERE pos < 100
)
SELECT '.birthYear' AS name, '' AS parent, coalesce(arg_min(CAST(birthYear AS VARCHAR), pos) FILTER (WHERE birthYear IS NOT NULL), '') AS SAMPLE_DATA, 'IntegerType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.seatNum' AS name, '' AS parent, coalesce(arg_min(CAST(seatNum AS VARCHAR), pos) FILTER (WHERE seatNum IS NOT NULL), '') AS SAMPLE_DATA, 'IntegerType' AS DATA_TYPE FROM w
