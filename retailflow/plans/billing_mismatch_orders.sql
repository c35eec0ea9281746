-- Orders whose stored total is NULL or differs from what their lines bill to.
WITH lines AS (
    SELECT DISTINCT * FROM order_lines
),
billed AS (
    SELECT order_id,
           round(sum(CASE WHEN quantity IS NULL OR unit_price IS NULL THEN 0
                          ELSE greatest(quantity * unit_price - coalesce(discount_amount, 0), 0)
                     END), 2) AS billed_total
    FROM lines GROUP BY order_id
),
headers AS (
    SELECT DISTINCT order_id, store_id, total_amount FROM order_headers
)
SELECT h.order_id, h.store_id, CAST(h.total_amount AS DOUBLE) AS total_amount,
       CAST(coalesce(b.billed_total, 0) AS DOUBLE) AS billed_total,
       CAST(h.total_amount - coalesce(b.billed_total, 0) AS DOUBLE) AS difference
FROM headers h LEFT JOIN billed b ON h.order_id = b.order_id
WHERE h.total_amount IS NULL OR h.total_amount <> coalesce(b.billed_total, 0)
