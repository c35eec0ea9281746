-- All-time revenue, discount given and gross sales per category.
WITH skus AS (
    SELECT sku_id, trim(lower(item_name), ' ') AS item_name,
           trim(lower(category), ' ') AS category, price
    FROM menu_skus WHERE sku_id <> ''
),
discounts AS (
    SELECT trim(discount_code, ' ') AS discount_code, discount_amount AS line_discount_amount
    FROM promo_codes WHERE discount_code <> ''
),
items AS (
    SELECT l.id, l.order_id, l.sku_id, l.quantity, l.unit_price, l.discount_code,
           l.discount_amount, l.created_at, l.quantity * l.unit_price AS item_total,
           s.item_name, s.category, s.price, d.line_discount_amount
    FROM order_lines l
    JOIN skus s ON l.sku_id = s.sku_id
    JOIN discounts d ON l.discount_code = d.discount_code
    WHERE l.order_id <> '' AND l.sku_id <> '' AND l.discount_code <> ''
      AND l.quantity IS NOT NULL AND l.quantity <> 0
      AND l.unit_price IS NOT NULL AND l.unit_price <> 0
)
SELECT category, CAST(sum(item_total) AS DOUBLE) AS revenue,
       CAST(sum(discount_amount) AS DOUBLE) AS discount_given,
       CAST(sum(item_total + discount_amount) AS DOUBLE) AS gross_sales
FROM items GROUP BY category ORDER BY revenue DESC
