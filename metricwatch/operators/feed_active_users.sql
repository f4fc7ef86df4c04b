WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT a.dimension, a.slice, a.bucket, a.users FROM fagg a
WHERE (a.dimension, a.slice) IN (SELECT (dimension, slice) FROM monitor_slices WHERE dataset = 'feed' AND metric = 'user')
