WITH
$INCLUDE(operators/intraday_series_cte.sql)
SELECT a.time AT TIME ZONE 'UTC' AS time, a.user_id, a.post_id, a.action, a.os, a.country, a.city, a.source
FROM feed_actions a, bounds WHERE a.time AT TIME ZONE 'UTC' >= lo AND a.time AT TIME ZONE 'UTC' < hi
