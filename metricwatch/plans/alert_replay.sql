WITH hbounds AS (SELECT TIMESTAMP '$START_DAY' AS hlo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hhi),
$INCLUDE(plans/history_cte.sql)
SELECT dataset, metric, dimension, slice, bucket, value, prev_value, low, up, deviation, is_alert FROM replay
