-- Of the customers who signed up in a month, the share with a delivered order N months later.
-- A customer is counted in its cohort once under each N it ordered in, and once under NULL.
WITH bought AS (
  SELECT customer_id, collect_set(12 * year(order_date) + month(order_date)) AS months
  FROM shop_orders
  WHERE status = 'delivered' AND order_date IS NOT NULL
  GROUP BY customer_id
), counted AS (
  SELECT trunc(signup_date, 'MM') AS cohort_month,
         explode(array_append(transform(coalesce(months, array()),
                                        m -> m - 12 * year(signup_date) - month(signup_date)), NULL)) AS n
  FROM customers LEFT JOIN bought USING (customer_id)
  WHERE signup_date IS NOT NULL
), cells AS (
  SELECT cohort_month, n, count(*) AS members,
         max(if(n IS NULL, count(*), NULL)) OVER (PARTITION BY cohort_month) AS cohort_size
  FROM counted
  GROUP BY cohort_month, n
)
SELECT cohort_month, CAST(n AS BIGINT) AS months_since, cohort_size, members AS active_customers,
       members / cohort_size AS retention_rate
FROM cells
WHERE n >= 0
ORDER BY cohort_month, months_since
