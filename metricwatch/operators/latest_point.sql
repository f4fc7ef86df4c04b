WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT dataset, metric, dimension, slice, bucket, value, low, up FROM bands WHERE pos = n_points
