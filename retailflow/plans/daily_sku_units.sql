-- Units and lines per order date, store (as integer) and SKU; copies once.
WITH h AS (
    SELECT DISTINCT * FROM order_headers
),
l AS (
    SELECT DISTINCT * FROM order_lines
)
SELECT CAST(h.order_time AS DATE) AS order_date,
       TRY_CAST(trim(h.store_id, ' ') AS INTEGER) AS store_id, l.sku_id,
       CAST(sum(l.quantity) AS BIGINT) AS units, count(*) AS lines
FROM l JOIN h ON l.order_id = h.order_id
GROUP BY 1, 2, 3
