-- Daily revenue per store with its running total.
WITH orders AS (
    SELECT * FROM order_headers WHERE order_id <> ''
),
daily AS (
    SELECT store_id, CAST(order_time AS DATE) AS order_date, sum(total_amount) AS daily_revenue
    FROM orders GROUP BY 1, 2
)
SELECT store_id, order_date, CAST(daily_revenue AS DOUBLE) AS daily_revenue,
       CAST(sum(daily_revenue) OVER (PARTITION BY store_id ORDER BY order_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_total
FROM daily ORDER BY store_id, order_date
