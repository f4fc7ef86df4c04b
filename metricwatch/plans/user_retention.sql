WITH active AS (
  SELECT DISTINCT user_id, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, os, country, source FROM feed_actions
  WHERE user_id IS NOT NULL AND time AT TIME ZONE 'UTC' >= TIMESTAMP '$START_DAY'
    AND time AT TIME ZONE 'UTC' < TIMESTAMP '$END_DAY' + INTERVAL 1 DAY
),
visits AS (
  SELECT DISTINCT p.dimension, p.slice, a.day, a.user_id
  FROM active a JOIN (SELECT DISTINCT dimension, slice FROM monitor_slices WHERE dataset = 'feed') p
    ON CASE p.dimension WHEN 'os' THEN a.os WHEN 'country' THEN a.country WHEN 'source' THEN a.source ELSE 'all' END = p.slice
),
later AS (SELECT v.*, CAST(unnest(generate_series(1, DATE '$END_DAY' - v.day)) AS INTEGER) AS days_later FROM visits v)
SELECT l.dimension, l.slice, l.day, l.days_later, count(*) AS users, count(r.user_id) AS returned
FROM later l LEFT JOIN (SELECT DISTINCT user_id, day FROM active) r ON r.user_id = l.user_id AND r.day = l.day + l.days_later
GROUP BY l.dimension, l.slice, l.day, l.days_later
