-- Orders, customers, units and net sales at all eight levels of day, store and category.
WITH h AS (
    SELECT DISTINCT order_id, nullif(customer_id, '') AS customer_id, CAST(order_time AS DATE) AS order_date,
           coalesce(TRY_CAST(trim(store_id, ' ') AS INTEGER), -1) AS store_id
    FROM order_headers
),
l AS (
    SELECT DISTINCT * FROM order_lines
),
m AS (
    SELECT sku_id, trim(lower(category), ' ') AS category FROM menu_skus WHERE sku_id <> ''
),
facts AS (
    SELECT h.*, coalesce(m.category, 'unknown') AS category, coalesce(l.quantity, 0) AS quantity,
           coalesce(greatest(l.quantity * l.unit_price - coalesce(l.discount_amount, 0), 0), 0) AS net,
           l.quantity * l.unit_price IS NULL AS unpriced
    FROM l JOIN h ON l.order_id = h.order_id LEFT JOIN m ON l.sku_id = m.sku_id
)
SELECT order_date, store_id, category, count(DISTINCT order_id) AS orders,
       count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(CASE WHEN unpriced THEN 0 ELSE net END) AS DOUBLE) AS net_sales
FROM facts GROUP BY CUBE (order_date, store_id, category)
