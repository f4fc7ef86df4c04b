WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT dataset, metric, dimension, slice, bucket, value, q25, q75, iqr, raw_low, raw_up FROM bands
