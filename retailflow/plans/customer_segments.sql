-- Customers with their fifth by last order, number of orders and money spent.
WITH c AS (
    SELECT customer_id, max(order_time) AS last_order, count(*) AS orders, sum(coalesce(total_amount, 0)) AS spent
    FROM (SELECT DISTINCT * FROM order_headers WHERE customer_id <> '') GROUP BY customer_id
)
SELECT customer_id, last_order, orders, CAST(spent AS DOUBLE) AS spent,
       CAST(1 + (5 * (rank() OVER (ORDER BY last_order) - 1)) // (SELECT count(*) FROM c) AS INTEGER) AS recency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // (SELECT count(*) FROM c) AS INTEGER) AS frequency_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY spent) - 1)) // (SELECT count(*) FROM c) AS INTEGER) AS spend_score
FROM c
