-- Per key of booking_messages.extras: earliest and latest msgTs and distinct messages holding it.
SELECT k AS map_key,
       min(msgTs) AS first_msg_ts,
       max(msgTs) AS last_msg_ts,
       count(DISTINCT msg_id) AS messages
FROM (SELECT unnest(map_keys(extras)) AS k, msgTs, msg_id FROM booking_messages WHERE extras IS NOT NULL)
GROUP BY k
