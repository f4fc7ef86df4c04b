WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT dataset, metric, dimension, slice, bucket, value, low, up,
       CAST(CASE WHEN value < low OR value > up THEN 1 ELSE 0 END AS INTEGER) AS breach FROM bands
