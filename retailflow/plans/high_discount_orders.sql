-- Orders with line discounts above 30% of gross value, rounded half away from zero in integer cents.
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
per_order AS (
    SELECT order_id, sum(quantity * unit_price) AS total, sum(discount_amount) AS discount
    FROM items GROUP BY order_id
),
cents AS (
    SELECT *, CAST(discount * 100 AS BIGINT) AS dc, CAST(total * 100 AS BIGINT) AS tc
    FROM per_order WHERE total <> 0 AND discount IS NOT NULL
),
pct AS (
    SELECT *, sign(dc) * sign(tc) * ((abs(dc) * 20000 + abs(tc)) // (2 * abs(tc))) AS hundredths
    FROM cents
)
SELECT order_id, CAST(total AS DOUBLE) AS total, CAST(discount AS DOUBLE) AS discount,
       hundredths / 100.0 AS discount_pct
FROM pct WHERE hundredths > 3000 ORDER BY hundredths DESC
