-- The Parquet data at loyalty_accounts.parquet inventoried with source 2's labels and bound.
WITH w AS (SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, * FROM loyalty_accounts) WHERE pos < 100),
wit AS (SELECT
  (SELECT contact FROM w WHERE contact IS NOT NULL ORDER BY pos LIMIT 1) AS contact,
  (SELECT preferences FROM w WHERE preferences IS NOT NULL ORDER BY pos LIMIT 1) AS preferences,
  (SELECT nameHistory FROM w WHERE nameHistory IS NOT NULL ORDER BY pos LIMIT 1) AS nameHistory
),
recs AS (
SELECT '.account_id' AS name, '' AS parent, coalesce(arg_min(CAST(account_id AS VARCHAR), pos) FILTER (WHERE account_id IS NOT NULL), '') AS SAMPLE_DATA, 'LongType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.memberNum' AS name, '' AS parent, coalesce(arg_min(memberNum, pos) FILTER (WHERE memberNum IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.memberName' AS name, '' AS parent, coalesce(arg_min(memberName, pos) FILTER (WHERE memberName IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.tier' AS name, '' AS parent, coalesce(arg_min(tier, pos) FILTER (WHERE tier IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.pointsBal' AS name, '' AS parent, coalesce(arg_min(CAST(pointsBal AS VARCHAR), pos) FILTER (WHERE pointsBal IS NOT NULL), '') AS SAMPLE_DATA, 'LongType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.milesYtd' AS name, '' AS parent, coalesce(arg_min(CAST(milesYtd AS VARCHAR), pos) FILTER (WHERE milesYtd IS NOT NULL), '') AS SAMPLE_DATA, 'IntegerType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.contact', '', '', 'StructType(StructField(phone,StructType(StructField(number,StringType,true), StructField(kind,StringType,true)),true), StructField(email,StringType,true), StructField(address,StructType(StructField(line1,StringType,true), StructField(city,StringType,true), StructField(postCode,StringType,true)),true))'
UNION ALL
SELECT '.contact.phone', 'contact', '', 'StructType(StructField(number,StringType,true), StructField(kind,StringType,true))'
UNION ALL
SELECT '.contact.phone.number', 'phone', coalesce(contact['phone']['number'], ''), 'StringType' FROM wit
UNION ALL
SELECT '.contact.phone.kind', 'phone', coalesce(contact['phone']['kind'], ''), 'StringType' FROM wit
UNION ALL
SELECT '.contact.email', 'contact', coalesce(contact['email'], ''), 'StringType' FROM wit
UNION ALL
SELECT '.contact.address', 'contact', '', 'StructType(StructField(line1,StringType,true), StructField(city,StringType,true), StructField(postCode,StringType,true))'
UNION ALL
SELECT '.contact.address.line1', 'address', coalesce(contact['address']['line1'], ''), 'StringType' FROM wit
UNION ALL
SELECT '.contact.address.city', 'address', coalesce(contact['address']['city'], ''), 'StringType' FROM wit
UNION ALL
SELECT '.contact.address.postCode', 'address', coalesce(contact['address']['postCode'], ''), 'StringType' FROM wit
UNION ALL
SELECT '.preferences', '', '', 'MapType(StringType,StringType,true)'
UNION ALL
SELECT '.preferences.' || k, 'preferences', coalesce(v, ''), 'StringType' FROM (SELECT unnest(map_keys(preferences)) AS k, unnest(map_values(preferences)) AS v FROM wit WHERE preferences IS NOT NULL)
UNION ALL
SELECT '.nameHistory', '', '', 'ArrayType(StringType,true)'
UNION ALL
SELECT '.nameHistory', 'nameHistory', nameHistory[1], 'StringType' FROM wit WHERE nameHistory[1] IS NOT NULL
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
src AS (SELECT * FROM lake_sources WHERE source_id = 2 LIMIT 1),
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
