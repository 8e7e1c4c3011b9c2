-- Delivered orders, revenue and average order value per Monday-start week and session channel.
SELECT trunc(o.order_date, 'week') AS week_start, s.channel, count(*) AS orders,
       CAST(sum(o.total_amount) AS DOUBLE) AS revenue,
       try_divide(CAST(sum(o.total_amount) AS DOUBLE), count(o.total_amount)) AS aov
FROM shop_orders o JOIN sessions s ON o.session_id = s.session_id
WHERE o.status = 'delivered'
GROUP BY 1, 2
ORDER BY week_start ASC NULLS LAST, s.channel ASC NULLS LAST
