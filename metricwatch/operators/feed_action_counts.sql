WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT metric AS action, dimension, slice, bucket, CAST(value AS BIGINT) AS events FROM feed_series
WHERE metric IN ('like', 'view')
