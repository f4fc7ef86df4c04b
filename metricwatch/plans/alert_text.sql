WITH
$INCLUDE(operators/intraday_series_cte.sql),
$INCLUDE(operators/daily_ctr_cte.sql),
snap AS (SELECT * FROM verdicts UNION ALL SELECT * FROM ctr_verdict)
SELECT s.dataset, s.metric, s.dimension, s.slice, s.bucket,
  CASE WHEN s.metric = 'ctr'
       THEN 'ctr: value ' || printf('%.2f', s.value) || ', deviation from previous '
            || coalesce(printf('%.2f', s.deviation * 100), 'nan') || '%'
       ELSE s.metric || ' by ' || s.dimension || '=' || s.slice || ': value ' || printf('%.2f', s.value)
            || ', deviation from previous ' || coalesce(printf('%.2f', s.deviation * 100), 'nan') || '%'
            || coalesce(' ' || r.mention, '')
  END AS text
FROM snap s LEFT JOIN alert_routes r ON r.dataset = s.dataset
WHERE s.is_alert = 1
