SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, time AT TIME ZONE 'UTC' AS time,
       user_id, post_id, action, os, country, city, source
FROM feed_actions
WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2026-11-02' AND time AT TIME ZONE 'UTC' < TIMESTAMP '2026-11-30'
