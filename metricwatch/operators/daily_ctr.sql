WITH
$INCLUDE(operators/daily_ctr_cte.sql)
SELECT day, views, likes, ctr FROM daily_ctr
