WITH
$INCLUDE(operators/intraday_series_cte.sql),
wanted AS (SELECT DISTINCT dataset, metric, dimension, slice FROM monitor_slices WHERE metric <> 'ctr'),
agg AS (SELECT dataset, metric, dimension, slice, max(bucket) AS last_bucket FROM intraday GROUP BY ALL),
s AS (
  SELECT w.dataset, w.metric, w.dimension, w.slice, a.last_bucket,
         CASE WHEN a.last_bucket IS NULL THEN CAST(epoch(b.hi - b.lo) / 900 AS BIGINT)
              ELSE CAST(epoch(b.hi - a.last_bucket) / 900 AS BIGINT) - 1 END AS silent_buckets
  FROM wanted w LEFT JOIN agg a USING (dataset, metric, dimension, slice), bounds b)
SELECT * FROM s WHERE silent_buckets >= 1
