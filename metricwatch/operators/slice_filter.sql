WITH
$INCLUDE(operators/intraday_series_cte.sql),
ff AS (SELECT t, user_id, action, os, country, source FROM f),
fan AS (
  SELECT 'os' AS dimension, os AS slice, t, user_id, action FROM ff
  UNION ALL SELECT 'country', country, t, user_id, action FROM ff
  UNION ALL SELECT 'source', source, t, user_id, action FROM ff)
SELECT dimension, slice, t AS time, user_id, action FROM fan
WHERE (dimension, slice) IN (SELECT (dimension, slice) FROM monitor_slices WHERE dataset = 'feed')
