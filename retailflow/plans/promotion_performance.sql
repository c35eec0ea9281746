-- What each promotion code brought in.
WITH h AS (
    SELECT DISTINCT order_id, nullif(customer_id, '') AS customer_id, order_time FROM order_headers
),
f AS (
    SELECT customer_id, arg_min(order_id, (order_time, order_id)) AS first_order, count(*) > 1 AS returned
    FROM h WHERE customer_id IS NOT NULL GROUP BY customer_id
),
l AS (
    SELECT DISTINCT * FROM order_lines WHERE discount_code <> ''
)
SELECT discount_code, count(DISTINCT l.order_id) AS orders,
       CAST(sum(CASE WHEN quantity * unit_price IS NULL THEN 0
                     ELSE greatest(quantity * unit_price - coalesce(discount_amount, 0), 0) END) AS DOUBLE) AS net_sales,
       CAST(sum(coalesce(discount_amount, 0)) AS DOUBLE) AS discount_given,
       count(DISTINCT h.customer_id) AS customers,
       count(DISTINCT CASE WHEN f.first_order = l.order_id THEN h.customer_id END) AS new_customers,
       count(DISTINCT CASE WHEN f.first_order = l.order_id AND returned THEN h.customer_id END) AS returned_customers
FROM l JOIN h ON l.order_id = h.order_id LEFT JOIN f ON f.customer_id = h.customer_id
GROUP BY discount_code
