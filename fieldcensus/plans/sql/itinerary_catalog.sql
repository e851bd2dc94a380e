-- booking_messages.itinerary: the witness in the first 100 rows, its first segment, that segment's tags.
WITH t AS (SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, itinerary FROM booking_messages) WHERE pos < 100),
w AS (SELECT itinerary AS it FROM t WHERE itinerary IS NOT NULL ORDER BY pos LIMIT 1),
one AS (SELECT w.it AS it, w.it['segments'][1] AS s FROM (SELECT 1 AS x) LEFT JOIN w ON true)
SELECT '.itinerary' AS name, '' AS parent, '' AS SAMPLE_DATA, 'StructType(StructField(cabin,StringType,true), StructField(segments,ArrayType(StructType(StructField(flightNo,StringType,true), StructField(depPort,StringType,true), StructField(arrPort,StringType,true), StructField(depTime,TimestampNTZType,true), StructField(tags,MapType(StringType,StringType,true),true)),true),true))' AS DATA_TYPE
UNION ALL SELECT '.itinerary.cabin', 'itinerary', coalesce(it['cabin'], ''), 'StringType' FROM one
UNION ALL SELECT '.itinerary.segments', 'itinerary', '', 'ArrayType(StructType(StructField(flightNo,StringType,true), StructField(depPort,StringType,true), StructField(arrPort,StringType,true), StructField(depTime,TimestampNTZType,true), StructField(tags,MapType(StringType,StringType,true),true)),true)'
UNION ALL SELECT '.itinerary.segments.flightNo', 'segments', coalesce(s['flightNo'], ''), 'StringType' FROM one
UNION ALL SELECT '.itinerary.segments.depPort', 'segments', coalesce(s['depPort'], ''), 'StringType' FROM one
UNION ALL SELECT '.itinerary.segments.arrPort', 'segments', coalesce(s['arrPort'], ''), 'StringType' FROM one
UNION ALL SELECT '.itinerary.segments.tags', 'segments', '', 'MapType(StringType,StringType,true)'
UNION ALL
SELECT '.itinerary.segments.tags.' || k, 'tags', coalesce(v, ''), 'StringType'
FROM (SELECT unnest(map_keys(s['tags'])) AS k, unnest(map_values(s['tags'])) AS v FROM one WHERE s['tags'] IS NOT NULL)
