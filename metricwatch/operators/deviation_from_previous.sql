WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT dataset, metric, dimension, slice, bucket, value, prev_value, deviation FROM bands
