-- Manifest rows that would stop or spoil a job, one row per problem.
WITH s AS (SELECT row_number() OVER () AS pos, * FROM lake_sources),
c AS (
  SELECT *, row_number() OVER (
    PARTITION BY source_id, job_name, file_type, satellite_table, message_type,
                 modelled_path, source_system, records_to_scan
    ORDER BY pos) AS copy
  FROM s
),
bad AS (SELECT * FROM c WHERE file_type IS NULL OR file_type NOT IN ('avro', 'parquet')),
p AS (
  SELECT job_name, source_id, 'bad_format' AS problem FROM bad
  UNION ALL
  SELECT job_name, source_id, 'unknown_job' FROM c
  WHERE NOT EXISTS (SELECT 1 FROM inventory_jobs j WHERE j.job_name IS NOT DISTINCT FROM c.job_name)
  UNION ALL
  SELECT job_name, source_id, 'repeated' FROM c WHERE copy > 1
  UNION ALL
  SELECT job_name, source_id, 'bad_bound' FROM c WHERE records_to_scan < 0
)
SELECT p.job_name, p.source_id, p.problem,
       EXISTS (SELECT 1 FROM bad b WHERE b.job_name IS NOT DISTINCT FROM p.job_name) AS job_fails
FROM p
