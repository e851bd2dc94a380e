-- Each string, int and bigint column of wide_profiles with its first non-null value in the first 100 rows.
WITH w AS (
  SELECT * FROM (SELECT row_number() OVER () - 1 AS __pos, * FROM wide_profiles) WHERE __pos < 100
),
u AS (
  UNPIVOT (SELECT __pos, COLUMNS(lambda c: c <> '__pos')::VARCHAR FROM w)
  ON COLUMNS(* EXCLUDE (__pos)) INTO NAME col VALUE val
),
firsts AS (SELECT col, arg_min(val, __pos) AS val FROM u WHERE val IS NOT NULL GROUP BY col),
cols AS (
  SELECT column_name AS col,
         CASE data_type WHEN 'VARCHAR' THEN 'StringType' WHEN 'INTEGER' THEN 'IntegerType' ELSE 'LongType' END AS DATA_TYPE
  FROM duckdb_columns()
  WHERE table_name = 'wide_profiles' AND data_type IN ('VARCHAR', 'INTEGER', 'BIGINT')
)
SELECT '.' || cols.col AS name, coalesce(firsts.val, '') AS SAMPLE_DATA, cols.DATA_TYPE
FROM cols LEFT JOIN firsts ON cols.col = firsts.col
