WITH
$INCLUDE(operators/intraday_series_cte.sql),
$INCLUDE(operators/daily_ctr_cte.sql)
SELECT * FROM verdicts UNION ALL SELECT * FROM ctr_verdict
