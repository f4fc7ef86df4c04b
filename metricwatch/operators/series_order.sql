WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT dataset, metric, dimension, slice, bucket, value, CAST(pos AS INTEGER) AS pos, CAST(n_points AS INTEGER) AS n_points FROM bands
