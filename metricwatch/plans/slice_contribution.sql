-- Change of every series alerting at $AS_OF, split by each value of the table's other dimensions.
WITH
$INCLUDE(operators/intraday_series_cte.sql),
alerts AS (
  SELECT v.dataset, v.metric, v.dimension, v.slice, v.bucket, p.bucket AS prev_bucket, v.value, v.prev_value
  FROM verdicts v
  JOIN bands p ON p.dataset = v.dataset AND p.metric = v.metric AND p.dimension = v.dimension AND p.slice = v.slice
  WHERE v.is_alert = 1 AND p.pos = p.n_points - 1
),
fo AS (
  SELECT 'os' AS dimension, os AS slice, 'country' AS other_dimension, country AS other_value, bucket, user_id, action FROM f
  UNION ALL SELECT 'os', os, 'source', source, bucket, user_id, action FROM f
  UNION ALL SELECT 'country', country, 'os', os, bucket, user_id, action FROM f
  UNION ALL SELECT 'country', country, 'source', source, bucket, user_id, action FROM f
  UNION ALL SELECT 'source', source, 'os', os, bucket, user_id, action FROM f
  UNION ALL SELECT 'source', source, 'country', country, bucket, user_id, action FROM f
),
fparts AS (
  SELECT dimension, slice, bucket, other_dimension, other_value, count(DISTINCT user_id) AS m_user,
         count(user_id) FILTER (WHERE action = 'like') AS m_like,
         count(user_id) FILTER (WHERE action = 'view') AS m_view
  FROM fo GROUP BY dimension, slice, bucket, other_dimension, other_value
),
mo AS (
  SELECT 'os' AS dimension, os AS slice, 'country' AS other_dimension, country AS other_value, bucket, user_id, reciever_id FROM mm
  UNION ALL SELECT 'country', country, 'os', os, bucket, user_id, reciever_id FROM mm
),
mparts AS (
  SELECT dimension, slice, bucket, other_dimension, other_value, count(user_id) AS m_user, count(reciever_id) AS m_mess
  FROM mo GROUP BY dimension, slice, bucket, other_dimension, other_value
),
parts AS (
  SELECT a.*, p.other_dimension, p.other_value, p.bucket AS at_bucket,
         CAST(CASE a.metric WHEN 'user' THEN m_user WHEN 'like' THEN m_like ELSE m_view END AS DOUBLE) AS m
  FROM alerts a JOIN fparts p ON a.dataset = 'feed' AND p.dimension = a.dimension AND p.slice = a.slice
   AND p.bucket IN (a.bucket, a.prev_bucket)
  UNION ALL
  SELECT a.*, p.other_dimension, p.other_value, p.bucket AS at_bucket,
         CAST(CASE a.metric WHEN 'user' THEN m_user ELSE m_mess END AS DOUBLE) AS m
  FROM alerts a JOIN mparts p ON a.dataset = 'message' AND p.dimension = a.dimension AND p.slice = a.slice
   AND p.bucket IN (a.bucket, a.prev_bucket)
),
totals AS (
  SELECT dataset, metric, dimension, slice, bucket, prev_bucket, other_dimension, other_value, value, prev_value,
         coalesce(sum(m) FILTER (WHERE at_bucket = bucket), 0) AS part_value,
         coalesce(sum(m) FILTER (WHERE at_bucket = prev_bucket), 0) AS part_prev_value
  FROM parts
  GROUP BY dataset, metric, dimension, slice, bucket, prev_bucket, other_dimension, other_value, value, prev_value
)
SELECT dataset, metric, dimension, slice, bucket, prev_bucket, other_dimension, other_value, part_value,
       part_prev_value, part_value - part_prev_value AS part_change, value - prev_value AS series_change,
       CASE WHEN value - prev_value <> 0 THEN (part_value - part_prev_value) / (value - prev_value) END AS share
FROM totals
WHERE part_value <> 0 OR part_prev_value <> 0
