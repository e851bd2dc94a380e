-- Witness of each string column of turnaround_events in its first 100 rows.
WITH w AS (
  SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, * FROM turnaround_events) WHERE pos < 100
)
SELECT '.eventUuid' AS name, '' AS parent, coalesce(arg_min(eventUuid, pos) FILTER (WHERE eventUuid IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.eventTime' AS name, '' AS parent, coalesce(arg_min(eventTime, pos) FILTER (WHERE eventTime IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.standId' AS name, '' AS parent, coalesce(arg_min(standId, pos) FILTER (WHERE standId IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.flightKey' AS name, '' AS parent, coalesce(arg_min(flightKey, pos) FILTER (WHERE flightKey IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.blockOn' AS name, '' AS parent, coalesce(arg_min(blockOn, pos) FILTER (WHERE blockOn IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.blockOff' AS name, '' AS parent, coalesce(arg_min(blockOff, pos) FILTER (WHERE blockOff IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.standArea' AS name, '' AS parent, coalesce(arg_min(standArea, pos) FILTER (WHERE standArea IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.delayCode' AS name, '' AS parent, coalesce(arg_min(delayCode, pos) FILTER (WHERE delayCode IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.crewNote' AS name, '' AS parent, coalesce(arg_min(crewNote, pos) FILTER (WHERE crewNote IS NOT NULL), '') AS SAMPLE_DATA, 'StringType' AS DATA_TYPE FROM w
