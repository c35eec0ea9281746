-- Per order: lines net of discount, floored at zero per line, copies once.
WITH lines AS (
    SELECT DISTINCT * FROM order_lines
),
billed AS (
    SELECT order_id,
           round(sum(CASE WHEN quantity IS NULL OR unit_price IS NULL THEN 0
                          ELSE greatest(quantity * unit_price - coalesce(discount_amount, 0), 0)
                     END), 2) AS billed_total
    FROM lines GROUP BY order_id
)
SELECT order_id, CAST(billed_total AS DOUBLE) AS billed_total FROM billed
