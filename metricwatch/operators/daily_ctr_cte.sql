-- Shared CTEs: daily views, likes and CTR of the eight complete UTC days before $AS_OF's day, and its verdict.
cd AS (SELECT CAST(TIMESTAMP '$AS_OF' AS DATE) AS d),
daily AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) FILTER (WHERE action = 'view') AS views,
         count(*) FILTER (WHERE action = 'like') AS likes
  FROM feed_actions, cd
  WHERE CAST(time AT TIME ZONE 'UTC' AS DATE) BETWEEN cd.d - 8 AND cd.d - 1
  GROUP BY 1
),
daily_ctr AS (
  SELECT day, views, likes, CASE WHEN views = 0 THEN NULL ELSE likes / views END AS ctr FROM daily
),
ctr_banded AS (
  SELECT day, CAST(day AS TIMESTAMP) AS bucket, ctr AS value,
    CASE WHEN count(ctr) OVER w5 = 5 THEN quantile_cont(ctr, 0.25) OVER w5 END AS q25,
    CASE WHEN count(ctr) OVER w5 = 5 THEN quantile_cont(ctr, 0.75) OVER w5 END AS q75,
    lag(ctr) OVER w AS prev_value, row_number() OVER w AS pos, count(*) OVER () AS n_points
  FROM daily_ctr
  WINDOW w AS (ORDER BY day), w5 AS (ORDER BY day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
),
ctr_bands AS (
  SELECT *,
    avg(q25 - 3 * (q75 - q25)) OVER (ORDER BY day ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS low,
    avg(q75 + 3 * (q75 - q25)) OVER (ORDER BY day ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING) AS up
  FROM ctr_banded
),
ctr_verdict AS (
  SELECT 'feed' AS dataset, 'ctr' AS metric, 'all' AS dimension, 'all' AS slice, bucket, value, prev_value, low, up,
         CASE WHEN prev_value IS NULL OR prev_value = 0 THEN NULL ELSE 1 - value / prev_value END AS deviation,
         CAST(CASE WHEN value < low OR value > up THEN 1 ELSE 0 END AS INTEGER) AS is_alert
  FROM ctr_bands WHERE pos = n_points
)
