WITH
$INCLUDE(operators/daily_ctr_cte.sql)
SELECT * FROM ctr_verdict WHERE is_alert = 1
