-- Shared CTEs: whole-day series history for [hlo, hhi) given by an hbounds CTE defined before this one.
hf AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS bucket, user_id, action, os, country, source
  FROM feed_actions, hbounds
  WHERE time AT TIME ZONE 'UTC' >= hlo AND time AT TIME ZONE 'UTC' < hhi
),
hfs AS (
  SELECT 'os' AS dimension, os AS slice, bucket, user_id, action FROM hf
  UNION ALL SELECT 'country', country, bucket, user_id, action FROM hf
  UNION ALL SELECT 'source', source, bucket, user_id, action FROM hf
),
hfagg AS (
  SELECT bucket, dimension, slice, count(DISTINCT user_id) AS users,
         count(user_id) FILTER (WHERE action = 'like') AS likes,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         bool_or(action = 'like') AS has_like, bool_or(action = 'view') AS has_view
  FROM hfs WHERE slice IS NOT NULL GROUP BY bucket, dimension, slice
),
hm_ AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS bucket, user_id, reciever_id, os, country
  FROM message_actions, hbounds
  WHERE time AT TIME ZONE 'UTC' >= hlo AND time AT TIME ZONE 'UTC' < hhi
),
hms AS (
  SELECT 'os' AS dimension, os AS slice, bucket, user_id, reciever_id FROM hm_
  UNION ALL SELECT 'country', country, bucket, user_id, reciever_id FROM hm_
),
hmagg AS (
  SELECT bucket, dimension, slice, count(user_id) AS senders, count(reciever_id) AS receivers
  FROM hms WHERE slice IS NOT NULL GROUP BY bucket, dimension, slice
),
hist AS (
  SELECT 'feed' AS dataset, m.metric, a.dimension, a.slice, a.bucket,
         CAST(CASE m.metric WHEN 'user' THEN users WHEN 'like' THEN likes ELSE views END AS DOUBLE) AS value
  FROM hfagg a
  JOIN (SELECT DISTINCT metric, dimension, slice FROM monitor_slices WHERE dataset = 'feed') m
    ON a.dimension = m.dimension AND a.slice = m.slice
  WHERE m.metric = 'user' OR (m.metric = 'like' AND has_like) OR (m.metric = 'view' AND has_view)
  UNION ALL
  SELECT 'message', m.metric, a.dimension, a.slice, a.bucket,
         CAST(CASE m.metric WHEN 'user' THEN senders ELSE receivers END AS DOUBLE)
  FROM hmagg a
  JOIN (SELECT DISTINCT metric, dimension, slice FROM monitor_slices WHERE dataset = 'message') m
    ON a.dimension = m.dimension AND a.slice = m.slice
  WHERE m.metric IN ('user', 'mess')
),
hbanded AS (
  SELECT *, CAST(bucket AS DATE) AS day,
    CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
    CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.75) OVER w5 END AS q75,
    lag(value) OVER w AS prev_value
  FROM hist
  WINDOW w AS (PARTITION BY dataset, metric, dimension, slice, CAST(bucket AS DATE) ORDER BY bucket),
         w5 AS (PARTITION BY dataset, metric, dimension, slice, CAST(bucket AS DATE) ORDER BY bucket
                ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
hreplay AS (
  SELECT dataset, metric, dimension, slice, bucket, value, prev_value,
    avg(q25 - 3 * (q75 - q25)) OVER wt AS low, avg(q75 + 3 * (q75 - q25)) OVER wt AS up,
    CASE WHEN prev_value IS NULL OR prev_value = 0 THEN NULL ELSE 1 - value / prev_value END AS deviation
  FROM hbanded
  WINDOW wt AS (PARTITION BY dataset, metric, dimension, slice, day ORDER BY bucket ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
hverdicts AS (
  SELECT *, CAST(CASE WHEN value < low OR value > up THEN 1 ELSE 0 END AS INTEGER) AS is_alert FROM hreplay
),
cdaily AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions, hbounds
  WHERE time AT TIME ZONE 'UTC' >= hlo - INTERVAL 7 DAY AND time AT TIME ZONE 'UTC' < hhi
  GROUP BY 1
),
cctr AS (SELECT day, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr FROM cdaily),
canch AS (
  SELECT a.day AS anchor, c.day, c.ctr FROM cctr a JOIN cctr c ON c.day BETWEEN a.day - 7 AND a.day, hbounds
  WHERE a.day >= CAST(hlo AS DATE) AND a.day < CAST(hhi AS DATE)
),
cband AS (
  SELECT *,
    CASE WHEN count(ctr) OVER w5 = 5 THEN quantile_cont(ctr, 0.25) OVER w5 END AS q25,
    CASE WHEN count(ctr) OVER w5 = 5 THEN quantile_cont(ctr, 0.75) OVER w5 END AS q75,
    lag(ctr) OVER w AS prev_value
  FROM canch
  WINDOW w AS (PARTITION BY anchor ORDER BY day), w5 AS (PARTITION BY anchor ORDER BY day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
cband2 AS (
  SELECT *, avg(q25 - 3 * (q75 - q25)) OVER wt AS low, avg(q75 + 3 * (q75 - q25)) OVER wt AS up
  FROM cband WINDOW wt AS (PARTITION BY anchor ORDER BY day ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
cverdicts AS (
  SELECT 'feed' AS dataset, 'ctr' AS metric, 'all' AS dimension, 'all' AS slice, CAST(day AS TIMESTAMP) AS bucket,
         ctr AS value, prev_value, low, up,
         CASE WHEN prev_value IS NULL OR prev_value = 0 THEN NULL ELSE 1 - ctr / prev_value END AS deviation,
         CAST(CASE WHEN ctr < low OR ctr > up THEN 1 ELSE 0 END AS INTEGER) AS is_alert
  FROM cband2 WHERE day = anchor
),
replay AS (SELECT * FROM hverdicts UNION ALL SELECT * FROM cverdicts)
