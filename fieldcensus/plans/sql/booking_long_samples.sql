-- Witness of msg_id, loyaltyId and milesBal in the first 100 rows of booking_messages.
WITH w AS (
  SELECT * FROM (SELECT row_number() OVER () - 1 AS pos, * FROM booking_messages) WHERE pos < 100
)
SELECT '.msg_id' AS name, '' AS parent, coalesce(arg_min(CAST(msg_id AS VARCHAR), pos) FILTER (WHERE msg_id IS NOT NULL), '') AS SAMPLE_DATA, 'LongType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.loyaltyId' AS name, '' AS parent, coalesce(arg_min(CAST(loyaltyId AS VARCHAR), pos) FILTER (WHERE loyaltyId IS NOT NULL), '') AS SAMPLE_DATA, 'LongType' AS DATA_TYPE FROM w
UNION ALL
SELECT '.milesBal' AS name, '' AS parent, coalesce(arg_min(CAST(milesBal AS VARCHAR), pos) FILTER (WHERE milesBal IS NOT NULL), '') AS SAMPLE_DATA, 'LongType' AS DATA_TYPE FROM w
