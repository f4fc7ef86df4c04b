WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT a.dimension, a.slice, a.bucket, a.distinct_senders AS senders FROM magg a
WHERE (a.dimension, a.slice) IN (SELECT (dimension, slice) FROM monitor_slices WHERE dataset = 'message')
