-- Curated order headers with line totals and weekday name.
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
),
totals AS (
    SELECT order_id, sum(item_total) AS order_total,
           sum(line_discount_amount) AS total_discount_amount
    FROM items GROUP BY order_id
)
SELECT o.order_id, o.customer_id, o.store_id, o.order_time, o.total_amount, o.created_at,
       CAST(t.order_total AS DOUBLE) AS order_total,
       CAST(t.total_discount_amount AS DOUBLE) AS total_discount_amount,
       dayname(o.order_time) AS day_of_week
FROM order_headers o LEFT JOIN totals t ON o.order_id = t.order_id
WHERE o.order_id <> ''
