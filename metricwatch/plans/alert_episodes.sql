WITH hbounds AS (SELECT TIMESTAMP '$START_DAY' AS hlo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hhi),
$INCLUDE(plans/history_cte.sql),
r AS (SELECT *, CASE WHEN metric = 'ctr' THEN NULL ELSE CAST(bucket AS DATE) END AS g FROM replay),
isl AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, metric, dimension, slice, g ORDER BY bucket)
          - row_number() OVER (PARTITION BY dataset, metric, dimension, slice, g, is_alert ORDER BY bucket) AS grp
  FROM r)
SELECT dataset, metric, dimension, slice, min(bucket) AS start_bucket, max(bucket) AS end_bucket, count(*) AS points,
       min(value) AS min_value, max(value) AS max_value
FROM isl WHERE is_alert = 1 GROUP BY dataset, metric, dimension, slice, g, grp
