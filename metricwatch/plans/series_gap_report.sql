WITH
$INCLUDE(operators/intraday_series_cte.sql),
closed AS (SELECT CAST(epoch(hi - lo) / 900 AS BIGINT) AS n FROM bounds),
wanted AS (SELECT DISTINCT dataset, metric, dimension, slice FROM monitor_slices WHERE metric <> 'ctr'),
agg AS (SELECT dataset, metric, dimension, slice, count(*) AS points, min(bucket) AS first_bucket, max(bucket) AS last_bucket
        FROM intraday GROUP BY ALL)
SELECT w.dataset, w.metric, w.dimension, w.slice, coalesce(a.points, 0) AS points,
       (SELECT n FROM closed) - coalesce(a.points, 0) AS missing, a.first_bucket, a.last_bucket
FROM wanted w LEFT JOIN agg a USING (dataset, metric, dimension, slice)
