WITH span AS (SELECT TIMESTAMP '$START_DAY' AS lo, TIMESTAMP '$END_DAY' + INTERVAL 1 DAY AS hi),
sent AS (SELECT time AT TIME ZONE 'UTC' AS tm, user_id, reciever_id FROM message_actions, span WHERE tm >= lo AND tm < hi),
done AS (
  SELECT time AT TIME ZONE 'UTC' AS tm, user_id, min(struct_pack(post_id, action)) AS what
  FROM feed_actions, span WHERE tm >= lo AND tm < hi GROUP BY 1, 2
)
SELECT s.tm, s.user_id, s.reciever_id, CASE WHEN near THEN d.tm END, CASE WHEN near THEN d.what.post_id END, CASE WHEN near THEN d.what.action END
FROM sent s ASOF LEFT JOIN done d ON s.user_id = d.user_id AND s.tm >= d.tm, LATERAL (SELECT d.tm >= s.tm - INTERVAL 30 MINUTE AS near)
