WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT bucket, CAST(t AS DATE) AS day, strftime(bucket, '%H:%M') AS hm, user_id, action, os, country, source FROM f
