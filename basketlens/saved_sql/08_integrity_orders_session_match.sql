-- Count and share of orders (any status) that match no session.
SELECT count(*) AS orders_total,
       CAST(sum(CASE WHEN s.session_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS orders_missing_session,
       try_divide(CAST(sum(CASE WHEN s.session_id IS NULL THEN 1 ELSE 0 END) AS DOUBLE), count(*)) AS missing_rate
FROM shop_orders o LEFT JOIN sessions s ON o.session_id = s.session_id
