WITH hbounds AS (SELECT TIMESTAMP '$START_DAY' AS hlo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hhi),
$INCLUDE(plans/history_cte.sql),
flagged AS (
  SELECT *, row_number() OVER (PARTITION BY dataset, metric, dimension, slice, CAST(bucket AS DATE) ORDER BY bucket)
    - row_number() OVER (PARTITION BY dataset, metric, dimension, slice, CAST(bucket AS DATE), is_alert ORDER BY bucket) AS run
  FROM hverdicts
),
episodes AS (
  SELECT dataset, metric, dimension, slice, min(bucket) AS a, max(bucket) AS b, count(*) AS points
  FROM flagged WHERE is_alert = 1 GROUP BY dataset, metric, dimension, slice, CAST(bucket AS DATE), run
),
covered AS (SELECT DISTINCT bucket FROM (SELECT unnest(generate_series(a, b, INTERVAL 15 MINUTE)) AS bucket FROM episodes)),
-- a bucket goes on with the one before only if some episode covers both
opened AS (
  SELECT bucket, NOT EXISTS (SELECT 1 FROM episodes e WHERE e.a <= c.bucket - INTERVAL 15 MINUTE AND e.b >= c.bucket) AS opens FROM covered c
),
incidents AS (SELECT bucket, sum(opens::INTEGER) OVER (ORDER BY bucket) AS incident FROM opened),
acked AS (
  SELECT i.incident, min(k.acked_at AT TIME ZONE 'UTC') AS first_acked_at
  FROM hverdicts r JOIN incidents i USING (bucket)
  JOIN alert_acks k ON k.dataset = r.dataset AND k.metric = r.metric AND k.dimension = r.dimension AND k.slice = r.slice AND k.bucket AT TIME ZONE 'UTC' = r.bucket
  WHERE r.is_alert = 1 GROUP BY 1
)
SELECT min(e.a), max(e.b), count(*), count(DISTINCT (e.dataset, e.metric, e.dimension, e.slice)), sum(e.points)::BIGINT, any_value(k.first_acked_at)
FROM episodes e JOIN incidents i ON i.bucket = e.a LEFT JOIN acked k USING (incident)
GROUP BY incident
