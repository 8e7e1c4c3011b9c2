-- Refund and cancel rates of orders of any status per delivery-time bucket.
WITH bucketed AS (
  SELECT CASE WHEN datediff(delivered_date, order_date) <= 3 THEN '0-3 days'
              WHEN datediff(delivered_date, order_date) <= 6 THEN '4-6 days'
              WHEN datediff(delivered_date, order_date) <= 10 THEN '7-10 days'
              ELSE '11+ days' END AS delivery_bucket,
         status
  FROM shop_orders WHERE delivered_date IS NOT NULL
)
SELECT delivery_bucket, count(*) AS orders,
       try_divide(CAST(count_if(status = 'refunded') AS DOUBLE), count(*)) AS refund_rate,
       try_divide(CAST(count_if(status = 'canceled') AS DOUBLE), count(*)) AS cancel_rate
FROM bucketed
GROUP BY delivery_bucket
ORDER BY CASE delivery_bucket WHEN '0-3 days' THEN 1 WHEN '4-6 days' THEN 2
                              WHEN '7-10 days' THEN 3 ELSE 4 END
