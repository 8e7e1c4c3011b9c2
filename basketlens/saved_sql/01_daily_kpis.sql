-- Delivered orders, distinct buyers, revenue and average order value per order day.
SELECT order_date, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DOUBLE) AS revenue,
       try_divide(CAST(sum(total_amount) AS DOUBLE), count(total_amount)) AS aov
FROM shop_orders
WHERE status = 'delivered'
GROUP BY order_date
ORDER BY order_date ASC NULLS LAST
