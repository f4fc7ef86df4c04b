WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT * FROM verdicts
