WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT bucket, CAST(count(user_id) AS DOUBLE) AS value FROM f WHERE action = 'like' AND os = 'iOS' GROUP BY bucket
