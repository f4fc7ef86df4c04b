WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT * FROM verdicts WHERE dataset = 'feed' AND is_alert = 1
