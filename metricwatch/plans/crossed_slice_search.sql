-- Narrowest combinations of os, country and source that make up 80 % of the change of each past alert.
WITH hbounds AS (SELECT TIMESTAMP '$START_DAY' AS hlo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hhi),
$INCLUDE(plans/history_cte.sql),
points AS (
  SELECT *, lag(bucket) OVER (PARTITION BY dataset, metric, dimension, slice, CAST(bucket AS DATE) ORDER BY bucket) AS prev_bucket
  FROM hverdicts
),
alerts AS (SELECT row_number() OVER () AS alert, * FROM points WHERE is_alert = 1 AND value <> prev_value),
events AS (
  SELECT 'feed' AS dataset, time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC') AS at_bucket, user_id, NULL AS reciever_id,
         action, os, country, source FROM feed_actions
  UNION ALL
  SELECT 'message', time_bucket(INTERVAL 15 MINUTE, time AT TIME ZONE 'UTC'), user_id, reciever_id, NULL, os, country, source FROM message_actions
),
involved AS (
  SELECT a.alert, a.dataset, a.metric, a.dimension, e.at_bucket = a.bucket AS now, e.user_id, e.reciever_id, e.action, e.os, e.country, e.source
  FROM alerts a JOIN events e ON e.dataset = a.dataset AND e.at_bucket IN (a.bucket, a.prev_bucket)
   AND CASE a.dimension WHEN 'os' THEN e.os WHEN 'country' THEN e.country ELSE e.source END = a.slice
),
chosen AS (
  SELECT o.x AS by_os, c.x AS by_country, s.x AS by_source
  FROM (VALUES (true), (false)) o(x), (VALUES (true), (false)) c(x), (VALUES (true), (false)) s(x)
),
crossed AS (
  SELECT alert, dataset, metric, now, user_id, reciever_id, action, CASE WHEN by_os THEN os END AS os,
         CASE WHEN by_country THEN country END AS country, CASE WHEN by_source THEN source END AS source
  FROM involved, chosen
  WHERE CASE dimension WHEN 'os' THEN by_os WHEN 'country' THEN by_country ELSE by_source END
    AND (NOT by_os OR os IS NOT NULL) AND (NOT by_country OR country IS NOT NULL) AND (NOT by_source OR source IS NOT NULL)
),
counted AS (
  SELECT alert, os, country, source, now,
         CASE WHEN dataset = 'feed' AND metric = 'user' THEN count(DISTINCT user_id)
              WHEN dataset = 'feed' THEN count(user_id) FILTER (WHERE action = metric)
              WHEN metric = 'user' THEN count(user_id) ELSE count(reciever_id) END AS n
  FROM crossed GROUP BY alert, dataset, metric, os, country, source, now
),
changes AS (SELECT alert, os, country, source, sum(CASE WHEN now THEN n ELSE -n END) AS change FROM counted GROUP BY alert, os, country, source),
explaining AS (
  SELECT a.*, c.os, c.country, c.source, CAST(c.change AS DOUBLE) / (a.value - a.prev_value) AS share
  FROM changes c JOIN alerts a USING (alert) WHERE CAST(c.change AS DOUBLE) / (a.value - a.prev_value) >= 0.8
)
SELECT dataset, metric, dimension, slice, bucket, os, country, source, share FROM explaining e
WHERE NOT EXISTS (
  SELECT 1 FROM explaining n
  WHERE n.alert = e.alert AND (e.os IS NULL OR n.os = e.os) AND (e.country IS NULL OR n.country = e.country)
    AND (e.source IS NULL OR n.source = e.source)
    AND (n.os IS NOT NULL)::INT + (n.country IS NOT NULL)::INT + (n.source IS NOT NULL)::INT
      > (e.os IS NOT NULL)::INT + (e.country IS NOT NULL)::INT + (e.source IS NOT NULL)::INT)
