-- Days of stock cover: newest stock over average daily units of 2024-01-23 to 2024-01-29.
WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, sku_id
                                     ORDER BY log_time DESC, id DESC) AS rn
        FROM stock_logs WHERE store_id IS NOT NULL
    ) WHERE rn = 1
),
h AS (
    SELECT DISTINCT * FROM order_headers
    WHERE order_time >= TIMESTAMP '2024-01-23 00:00:00'
      AND order_time < TIMESTAMP '2024-01-30 00:00:00'
),
l AS (
    SELECT DISTINCT * FROM order_lines
),
units AS (
    SELECT TRY_CAST(trim(h.store_id, ' ') AS INTEGER) AS store_id, l.sku_id,
           CAST(sum(l.quantity) AS DOUBLE) / 7.0 AS avg_daily_units
    FROM l JOIN h ON l.order_id = h.order_id GROUP BY 1, 2
)
SELECT n.store_id, n.sku_id, n.current_stock, u.avg_daily_units,
       CASE WHEN u.avg_daily_units > 0
            THEN CAST(n.current_stock AS DOUBLE) / u.avg_daily_units END AS cover_days
FROM newest n JOIN units u ON n.store_id = u.store_id AND n.sku_id = u.sku_id
