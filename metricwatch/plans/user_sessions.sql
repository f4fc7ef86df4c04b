WITH span AS (SELECT TIMESTAMP '$START_DAY' AS lo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hi),
active AS (
  SELECT time AT TIME ZONE 'UTC' AS tm, user_id, os, country, source FROM feed_actions
  UNION ALL SELECT time AT TIME ZONE 'UTC', user_id, os, country, source FROM message_actions
),
sliced AS (
  SELECT p.dimension, p.slice, a.tm, a.user_id
  FROM active a, span, (SELECT DISTINCT dimension, slice FROM monitor_slices WHERE dataset = 'feed') p
  WHERE a.tm >= lo AND a.tm < hi AND a.user_id IS NOT NULL
    AND CASE p.dimension WHEN 'os' THEN a.os WHEN 'country' THEN a.country WHEN 'source' THEN a.source ELSE 'all' END = p.slice
),
marked AS (
  SELECT *, CASE WHEN tm - lag(tm) OVER w < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS begins
  FROM sliced WINDOW w AS (PARTITION BY dimension, slice, user_id ORDER BY tm)
),
numbered AS (
  SELECT *, sum(begins) OVER (PARTITION BY dimension, slice, user_id ORDER BY tm) AS session FROM marked
),
sessions AS (
  SELECT dimension, slice, min(tm) AS started, count(*) AS events, epoch_us(max(tm)) - epoch_us(min(tm)) AS micros
  FROM numbered GROUP BY dimension, slice, user_id, session
)
SELECT dimension, slice, time_bucket(INTERVAL 15 MINUTE, started) AS bucket, count(*) AS sessions, sum(events)::BIGINT AS events, sum(micros) / 1e6 AS seconds
FROM sessions GROUP BY 1, 2, 3
