-- booking_messages.travellers: fields sampled from the first element of the first non-null array in the first 100 rows.
WITH t AS (SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, travellers FROM booking_messages) WHERE pos < 100),
w AS (SELECT travellers AS a FROM t WHERE travellers IS NOT NULL ORDER BY pos LIMIT 1),
one AS (SELECT w.a[1] AS e FROM (SELECT 1 AS x) LEFT JOIN w ON true)
SELECT '.travellers' AS name, '' AS parent, '' AS SAMPLE_DATA, 'ArrayType(StructType(StructField(givenName,StringType,true), StructField(familyName,StringType,true), StructField(dob,StringType,true), StructField(seq,IntegerType,true)),true)' AS DATA_TYPE
UNION ALL SELECT '.travellers.givenName', 'travellers', coalesce(e['givenName'], ''), 'StringType' FROM one
UNION ALL SELECT '.travellers.familyName', 'travellers', coalesce(e['familyName'], ''), 'StringType' FROM one
UNION ALL SELECT '.travellers.dob', 'travellers', coalesce(e['dob'], ''), 'StringType' FROM one
UNION ALL SELECT '.travellers.seq', 'travellers', coalesce(CAST(e['seq'] AS VARCHAR), ''), 'IntegerType' FROM one
