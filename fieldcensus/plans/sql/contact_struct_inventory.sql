-- loyalty_accounts.contact sampled from its first non-null value over all rows.
WITH t AS (SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, contact FROM loyalty_accounts) ),
w AS (SELECT contact AS c FROM t WHERE contact IS NOT NULL ORDER BY pos LIMIT 1),
one AS (SELECT w.c AS c FROM (SELECT 1 AS x) LEFT JOIN w ON true)
SELECT '.contact' AS name, '' AS parent, '' AS SAMPLE_DATA, 'StructType(StructField(phone,StructType(StructField(number,StringType,true), StructField(kind,StringType,true)),true), StructField(email,StringType,true), StructField(address,StructType(StructField(line1,StringType,true), StructField(city,StringType,true), StructField(postCode,StringType,true)),true))' AS DATA_TYPE
UNION ALL SELECT '.contact.phone', 'contact', '', 'StructType(StructField(number,StringType,true), StructField(kind,StringType,true))'
UNION ALL SELECT '.contact.phone.number', 'phone', coalesce(c['phone']['number'], ''), 'StringType' FROM one
UNION ALL SELECT '.contact.phone.kind', 'phone', coalesce(c['phone']['kind'], ''), 'StringType' FROM one
UNION ALL SELECT '.contact.email', 'contact', coalesce(c['email'], ''), 'StringType' FROM one
UNION ALL SELECT '.contact.address', 'contact', '', 'StructType(StructField(line1,StringType,true), StructField(city,StringType,true), StructField(postCode,StringType,true))'
UNION ALL SELECT '.contact.address.line1', 'address', coalesce(c['address']['line1'], ''), 'StringType' FROM one
UNION ALL SELECT '.contact.address.city', 'address', coalesce(c['address']['city'], ''), 'StringType' FROM one
UNION ALL SELECT '.contact.address.postCode', 'address', coalesce(c['address']['postCode'], ''), 'StringType' FROM one
