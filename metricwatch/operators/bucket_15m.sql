SELECT time AT TIME ZONE 'UTC' AS time, time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS bucket FROM feed_actions
