-- Distinct orders and revenue per hour of day since 2024-01-23 00:00.
WITH orders AS (
    SELECT * FROM order_headers WHERE order_id <> ''
)
SELECT CAST(hour(order_time) AS INTEGER) AS order_hour,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(sum(total_amount) AS DOUBLE) AS total_revenue
FROM orders WHERE order_time >= TIMESTAMP '2024-01-23 00:00:00'
GROUP BY 1 ORDER BY 1
