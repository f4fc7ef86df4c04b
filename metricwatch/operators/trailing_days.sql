SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, time AT TIME ZONE 'UTC' AS time,
       user_id, post_id, action, os, country, city, source
FROM feed_actions
WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN CAST(TIMESTAMP '$AS_OF' AS DATE) - 8 AND CAST(TIMESTAMP '$AS_OF' AS DATE) - 1
