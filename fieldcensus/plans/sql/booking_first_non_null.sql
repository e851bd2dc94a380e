-- First non-null value and its 0-based file position for each string, int and bigint column of booking_messages.
WITH t AS (SELECT row_number() OVER () - 1 AS pos, * FROM booking_messages)
SELECT 'msg_id' AS column_name, min(pos) FILTER (WHERE msg_id IS NOT NULL) AS witness_pos, arg_min(CAST(msg_id AS VARCHAR), pos) FILTER (WHERE msg_id IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'bookingRef' AS column_name, min(pos) FILTER (WHERE bookingRef IS NOT NULL) AS witness_pos, arg_min(bookingRef, pos) FILTER (WHERE bookingRef IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'sourceSystem' AS column_name, min(pos) FILTER (WHERE sourceSystem IS NOT NULL) AS witness_pos, arg_min(sourceSystem, pos) FILTER (WHERE sourceSystem IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'givenName' AS column_name, min(pos) FILTER (WHERE givenName IS NOT NULL) AS witness_pos, arg_min(givenName, pos) FILTER (WHERE givenName IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'familyName' AS column_name, min(pos) FILTER (WHERE familyName IS NOT NULL) AS witness_pos, arg_min(familyName, pos) FILTER (WHERE familyName IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'birthYear' AS column_name, min(pos) FILTER (WHERE birthYear IS NOT NULL) AS witness_pos, arg_min(CAST(birthYear AS VARCHAR), pos) FILTER (WHERE birthYear IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'seatNum' AS column_name, min(pos) FILTER (WHERE seatNum IS NOT NULL) AS witness_pos, arg_min(CAST(seatNum AS VARCHAR), pos) FILTER (WHERE seatNum IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'loyaltyId' AS column_name, min(pos) FILTER (WHERE loyaltyId IS NOT NULL) AS witness_pos, arg_min(CAST(loyaltyId AS VARCHAR), pos) FILTER (WHERE loyaltyId IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'milesBal' AS column_name, min(pos) FILTER (WHERE milesBal IS NOT NULL) AS witness_pos, arg_min(CAST(milesBal AS VARCHAR), pos) FILTER (WHERE milesBal IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'docExpiry' AS column_name, min(pos) FILTER (WHERE docExpiry IS NOT NULL) AS witness_pos, arg_min(docExpiry, pos) FILTER (WHERE docExpiry IS NOT NULL) AS witness FROM t
UNION ALL
SELECT 'payload' AS column_name, min(pos) FILTER (WHERE payload IS NOT NULL) AS witness_pos, arg_min(payload, pos) FILTER (WHERE payload IS NOT NULL) AS witness FROM t
