WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT v.dataset, v.metric, v.dimension, v.slice, v.bucket,
       '[' || r.dashboard_caption || '](' || r.dashboard_url || ')' AS link, 'MarkdownV2' AS parse_mode
FROM verdicts v JOIN alert_routes r ON r.dataset = v.dataset WHERE v.is_alert = 1
