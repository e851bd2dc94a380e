-- The full inventory of wide_profiles as source 4: first 1000 rows, lake_nightly keywords, core types.
WITH w AS (
  SELECT * FROM (SELECT row_number() OVER () - 1 AS __pos, * FROM wide_profiles) WHERE __pos < 1000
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
),
recs AS (
  SELECT '.' || cols.col AS name, '' AS parent, coalesce(firsts.val, '') AS SAMPLE_DATA, cols.DATA_TYPE
  FROM cols LEFT JOIN firsts ON cols.col = firsts.col
),
raw_kw AS (
  SELECT 'prefix' AS list, prefix_keywords AS raw FROM inventory_jobs WHERE job_name = 'lake_nightly'
  UNION ALL SELECT 'suffix', suffix_keywords FROM inventory_jobs WHERE job_name = 'lake_nightly'
  UNION ALL SELECT 'parent', parent_keywords FROM inventory_jobs WHERE job_name = 'lake_nightly'
),
kw AS (
  SELECT DISTINCT list, lower(trim(piece)) AS k
  FROM (SELECT list, unnest(string_split(raw, ',')) AS piece FROM raw_kw WHERE raw IS NOT NULL)
  WHERE trim(piece) <> ''
),
src AS (SELECT * FROM lake_sources WHERE source_id = 4 LIMIT 1),
p AS (
  SELECT *, lower(name) AS lp, regexp_extract(lower(name), '[^.]*$') AS leaf FROM recs
),
flagged AS (
  SELECT p.*,
    CASE
      WHEN DATA_TYPE NOT IN ('StringType', 'IntegerType', 'LongType') THEN '-'
      WHEN (EXISTS (SELECT 1 FROM kw WHERE list = 'prefix' AND instr(lp, k) > 0)
            AND EXISTS (SELECT 1 FROM kw WHERE list = 'suffix' AND instr(lp, k) > 0))
        OR (EXISTS (SELECT 1 FROM kw WHERE list = 'parent' AND instr(lp, k) > 0
                    AND instr(lp, k) < length(lp) - length(leaf))
            AND EXISTS (SELECT 1 FROM kw WHERE list = 'suffix' AND instr('.' || leaf, k) > 0))
      THEN 'Y' ELSE 'N'
    END AS PERSONAL_DATA
  FROM p
)
SELECT name, parent, SAMPLE_DATA, DATA_TYPE,
       src.satellite_table AS SATELLITE_TABLE,
       regexp_replace(name, '^\.', '') AS SOURCE_ELEMENT,
       regexp_extract(name, '[^.]*$') AS ATTRIBUTE,
       src.message_type AS MESSAGE_TYPE,
       src.modelled_path AS MODELLED_PATH,
       src.source_system AS SOURCE_SYSTEM,
       PERSONAL_DATA
FROM flagged, src
