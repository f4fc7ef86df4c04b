-- Shared CTEs: today's closed-bucket feed and message series at $AS_OF (UTC).
bounds AS (
  SELECT date_trunc('day', TIMESTAMP '$AS_OF') AS lo,
         time_bucket(INTERVAL 15 MINUTE, TIMESTAMP '$AS_OF') AS hi
),
f AS (
  SELECT time AT TIME ZONE 'UTC' AS t, time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS bucket,
         user_id, action, os, country, source
  FROM feed_actions, bounds
  WHERE time AT TIME ZONE 'UTC' >= lo AND time AT TIME ZONE 'UTC' < hi
),
fs AS (
  SELECT 'os' AS dimension, os AS slice, bucket, user_id, action FROM f
  UNION ALL SELECT 'country', country, bucket, user_id, action FROM f
  UNION ALL SELECT 'source', source, bucket, user_id, action FROM f
),
fagg AS (
  SELECT bucket, dimension, slice, count(DISTINCT user_id) AS users,
         count(user_id) FILTER (WHERE action = 'like') AS likes,
         count(user_id) FILTER (WHERE action = 'view') AS views,
         bool_or(action = 'like') AS has_like, bool_or(action = 'view') AS has_view
  FROM fs WHERE slice IS NOT NULL GROUP BY bucket, dimension, slice
),
feed_series AS (
  SELECT 'feed' AS dataset, m.metric, a.dimension, a.slice, a.bucket,
         CAST(CASE m.metric WHEN 'user' THEN users WHEN 'like' THEN likes ELSE views END AS DOUBLE) AS value
  FROM fagg a
  JOIN (SELECT DISTINCT metric, dimension, slice FROM monitor_slices WHERE dataset = 'feed') m
    ON a.dimension = m.dimension AND a.slice = m.slice
  WHERE m.metric = 'user' OR (m.metric = 'like' AND has_like) OR (m.metric = 'view' AND has_view)
),
mm AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS bucket, user_id, reciever_id, os, country
  FROM message_actions, bounds
  WHERE time AT TIME ZONE 'UTC' >= lo AND time AT TIME ZONE 'UTC' < hi
),
ms AS (
  SELECT 'os' AS dimension, os AS slice, bucket, user_id, reciever_id FROM mm
  UNION ALL SELECT 'country', country, bucket, user_id, reciever_id FROM mm
),
magg AS (
  SELECT bucket, dimension, slice, count(user_id) AS senders, count(DISTINCT user_id) AS distinct_senders,
         count(reciever_id) AS receivers
  FROM ms WHERE slice IS NOT NULL GROUP BY bucket, dimension, slice
),
message_series AS (
  SELECT 'message' AS dataset, m.metric, a.dimension, a.slice, a.bucket,
         CAST(CASE m.metric WHEN 'user' THEN senders ELSE receivers END AS DOUBLE) AS value
  FROM magg a
  JOIN (SELECT DISTINCT metric, dimension, slice FROM monitor_slices WHERE dataset = 'message') m
    ON a.dimension = m.dimension AND a.slice = m.slice
  WHERE m.metric IN ('user', 'mess')
),
intraday AS (SELECT * FROM feed_series UNION ALL SELECT * FROM message_series),
banded AS (
  SELECT *,
    CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.25) OVER w5 END AS q25,
    CASE WHEN count(value) OVER w5 = 5 THEN quantile_cont(value, 0.75) OVER w5 END AS q75,
    lag(value) OVER w AS prev_value,
    row_number() OVER w AS pos,
    count(*) OVER (PARTITION BY dataset, metric, dimension, slice) AS n_points
  FROM intraday
  WINDOW w AS (PARTITION BY dataset, metric, dimension, slice ORDER BY bucket),
         w5 AS (PARTITION BY dataset, metric, dimension, slice ORDER BY bucket ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
fenced AS (
  SELECT *, q75 - q25 AS iqr, q25 - 3 * (q75 - q25) AS raw_low, q75 + 3 * (q75 - q25) AS raw_up FROM banded
),
bands AS (
  SELECT *,
    avg(raw_low) OVER (PARTITION BY dataset, metric, dimension, slice ORDER BY bucket ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS low,
    avg(raw_up) OVER (PARTITION BY dataset, metric, dimension, slice ORDER BY bucket ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS up,
    CASE WHEN prev_value IS NULL OR prev_value = 0 THEN NULL ELSE 1 - value / prev_value END AS deviation
  FROM fenced
),
verdicts AS (
  SELECT dataset, metric, dimension, slice, bucket, value, prev_value, low, up, deviation,
         CAST(CASE WHEN value < low OR value > up THEN 1 ELSE 0 END AS INTEGER) AS is_alert
  FROM bands WHERE pos = n_points
)
