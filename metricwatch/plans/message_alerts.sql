WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT * FROM verdicts WHERE dataset = 'message' AND is_alert = 1
