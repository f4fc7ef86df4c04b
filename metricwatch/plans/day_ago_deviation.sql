WITH hbounds AS (SELECT TIMESTAMP '$START_DAY' - INTERVAL 1 DAY AS hlo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hhi),
$INCLUDE(plans/history_cte.sql)
SELECT c.dataset, c.metric, c.dimension, c.slice, c.bucket, c.value, p.value AS day_ago_value,
       CASE WHEN p.value IS NULL OR p.value = 0 THEN NULL ELSE 1 - c.value / p.value END AS deviation
FROM hist c LEFT JOIN hist p
  ON p.dataset = c.dataset AND p.metric = c.metric AND p.dimension = c.dimension AND p.slice = c.slice
 AND p.bucket = c.bucket - INTERVAL 1 DAY
WHERE c.bucket >= TIMESTAMP '$START_DAY'
