WITH hbounds AS (SELECT TIMESTAMP '$START_DAY' AS hlo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hhi),
$INCLUDE(plans/history_cte.sql),
ends AS (
  -- each series begins with a silence and has one after every point
  SELECT dataset, metric, dimension, slice, bucket + INTERVAL 15 MINUTE AS silent_from, value AS last_value FROM hist
  UNION ALL
  SELECT DISTINCT dataset, metric, dimension, slice, hlo, CAST(NULL AS DOUBLE) FROM monitor_slices, hbounds WHERE metric <> 'ctr'
),
spans AS (
  SELECT *, coalesce(lead(silent_from) OVER (PARTITION BY dataset, metric, dimension, slice ORDER BY silent_from, last_value NULLS FIRST)
                     - INTERVAL 15 MINUTE, hhi) AS silent_to
  FROM ends, hbounds
)
SELECT dataset, metric, dimension, slice, silent_from, silent_from + INTERVAL 60 MINUTE AS alarm_at, last_value
FROM spans WHERE silent_to >= silent_from + INTERVAL 60 MINUTE
