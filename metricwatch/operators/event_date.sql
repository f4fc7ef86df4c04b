SELECT 'feed' AS dataset, time AT TIME ZONE 'UTC' AS time, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day FROM feed_actions
UNION ALL
SELECT 'message', time AT TIME ZONE 'UTC', CAST(time AT TIME ZONE 'UTC' AS DATE) FROM message_actions
