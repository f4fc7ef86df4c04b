WITH posts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS bucket, post_id, count(DISTINCT user_id) AS users
  FROM feed_actions GROUP BY 1, 2 HAVING count(user_id) > 0
),
ranked AS (SELECT *, CAST(rank() OVER (PARTITION BY bucket ORDER BY users DESC) AS INTEGER) AS rank FROM posts)
SELECT r.bucket, r.post_id, r.users, r.rank, b.rank AS prev_rank, b.rank - r.rank AS rise
FROM ranked r LEFT JOIN ranked b ON b.post_id = r.post_id AND b.bucket = r.bucket - INTERVAL 15 MINUTE
WHERE r.rank <= 10 AND r.bucket >= TIMESTAMP '$START_DAY' AND r.bucket < TIMESTAMP '$END_DAY' + INTERVAL 1 DAY
