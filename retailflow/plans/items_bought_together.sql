-- Pairs of menu items in the same order, with support, confidence and lift.
WITH b AS (
    SELECT DISTINCT order_id, sku_id FROM order_lines
    WHERE quantity > 0 AND sku_id IN (SELECT sku_id FROM menu_skus)
),
n AS (
    SELECT sku_id, count(*) AS held FROM b GROUP BY sku_id
),
t AS (
    SELECT count(DISTINCT order_id) AS total FROM b
),
p AS (
    SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, count(*) AS baskets
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY 1, 2
)
SELECT sku_a, sku_b, baskets, baskets / total AS support, baskets / a.held AS confidence_a,
       baskets / b.held AS confidence_b, baskets / a.held / (b.held / total) AS lift
FROM p JOIN n a ON a.sku_id = sku_a JOIN n b ON b.sku_id = sku_b, t
