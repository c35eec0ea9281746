-- Customers with at least 5 order rows and 500 spent since 2023-12-31 00:00.
WITH orders AS (
    SELECT * FROM order_headers WHERE order_id <> ''
)
SELECT customer_id, count(*) AS total_orders, CAST(sum(total_amount) AS DOUBLE) AS total_spent
FROM orders WHERE order_time >= TIMESTAMP '2023-12-31 00:00:00'
GROUP BY customer_id
HAVING count(*) >= 5 AND sum(total_amount) >= 500
ORDER BY total_spent DESC
