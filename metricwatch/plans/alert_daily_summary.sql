WITH hbounds AS (SELECT TIMESTAMP '$START_DAY' AS hlo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hhi),
$INCLUDE(plans/history_cte.sql)
SELECT CAST(bucket AS DATE) AS day, dataset, metric, count(*) AS points,
       count(*) FILTER (WHERE low IS NOT NULL AND up IS NOT NULL) AS judged,
       count(*) FILTER (WHERE is_alert = 1) AS alerts,
       count(DISTINCT CASE WHEN is_alert = 1 THEN dimension || chr(1) || slice END) AS series_alerting
FROM replay GROUP BY ALL
