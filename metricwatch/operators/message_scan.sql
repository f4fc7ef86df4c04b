WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT bucket, CAST(bucket AS DATE) AS day, user_id, reciever_id, os, country FROM mm
