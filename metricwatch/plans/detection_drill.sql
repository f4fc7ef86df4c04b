WITH hbounds AS (SELECT TIMESTAMP '$START_DAY' AS hlo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hhi),
$INCLUDE(plans/history_cte.sql)
SELECT dataset, metric, dimension, slice, CAST(hour(bucket) AS INTEGER) AS hour, factor, count(*) AS points,
       count(*) FILTER (WHERE factor * value < low OR factor * value > up) AS noticed
FROM hverdicts, (SELECT unnest([0.5::DOUBLE, 2::DOUBLE]) AS factor)
WHERE low IS NOT NULL AND up IS NOT NULL AND is_alert = 0
GROUP BY dataset, metric, dimension, slice, hour(bucket), factor
