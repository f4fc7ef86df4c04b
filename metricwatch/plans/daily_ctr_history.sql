SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       CASE WHEN count(*) FILTER (WHERE action = 'view') = 0 THEN NULL
            ELSE count(*) FILTER (WHERE action = 'like') / count(*) FILTER (WHERE action = 'view') END AS ctr
FROM feed_actions
WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '$START_DAY' AND time AT TIME ZONE 'UTC' < TIMESTAMP '$END_DAY' + INTERVAL 1 DAY
GROUP BY 1
