-- Every job's keyword lists split on commas, trimmed, lower-cased, empties dropped, repeats once.
WITH l AS (
  SELECT job_name, 'prefix' AS list, prefix_keywords AS raw FROM inventory_jobs
  UNION ALL SELECT job_name, 'suffix', suffix_keywords FROM inventory_jobs
  UNION ALL SELECT job_name, 'parent', parent_keywords FROM inventory_jobs
),
p AS (SELECT job_name, list, unnest(string_split(raw, ',')) AS piece FROM l WHERE raw IS NOT NULL)
SELECT DISTINCT job_name, list, lower(trim(piece)) AS keyword
FROM p
WHERE trim(piece) <> ''
