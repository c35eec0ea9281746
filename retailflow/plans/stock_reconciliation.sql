-- Stock changes between consecutive readings, and the units sold in between.
WITH r AS (
    SELECT store_id, sku_id, log_time, arg_max(current_stock, id) AS stock FROM stock_logs
    WHERE store_id IS NOT NULL AND current_stock IS NOT NULL GROUP BY ALL
),
g AS (
    SELECT store_id, sku_id, log_time AS to_time, stock AS current_stock,
           lag(log_time) OVER w AS from_time, lag(stock) OVER w AS previous_stock
    FROM r WINDOW w AS (PARTITION BY store_id, sku_id ORDER BY log_time)
),
sold AS (
    SELECT TRY_CAST(trim(h.store_id, ' ') AS INTEGER) AS store_id, l.sku_id, h.order_time, l.quantity
    FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM order_headers) h USING (order_id)
),
u AS (
    SELECT g.store_id, g.sku_id, to_time, sum(quantity) AS units
    FROM g JOIN sold s ON s.store_id = g.store_id AND s.sku_id = g.sku_id AND order_time > from_time AND order_time <= to_time
    GROUP BY ALL
)
SELECT store_id, sku_id, from_time, to_time, previous_stock, current_stock,
       CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
       CAST(current_stock - previous_stock + coalesce(units, 0) AS BIGINT) AS unexplained
FROM g LEFT JOIN u USING (store_id, sku_id, to_time) WHERE from_time IS NOT NULL
