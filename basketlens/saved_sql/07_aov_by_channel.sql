-- Delivered orders, buyers, average order value, revenue and date span per session channel.
SELECT s.channel, count(*) AS orders, count(DISTINCT o.customer_id) AS customers,
       try_divide(CAST(sum(o.total_amount) AS DOUBLE), count(o.total_amount)) AS aov,
       CAST(sum(o.total_amount) AS DOUBLE) AS revenue,
       min(o.order_date) AS first_order_date, max(o.order_date) AS last_order_date
FROM shop_orders o JOIN sessions s ON o.session_id = s.session_id
WHERE o.status = 'delivered'
GROUP BY s.channel
ORDER BY aov DESC NULLS LAST, s.channel ASC NULLS LAST
