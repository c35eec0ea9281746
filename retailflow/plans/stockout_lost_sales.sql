-- Units and revenue lost while items were out of stock.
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
),
t AS (
    SELECT store_id, sku_id, previous_stock <= 0 AS is_out, epoch_us(to_time) - epoch_us(from_time) AS length, coalesce(units, 0) AS sold
    FROM g LEFT JOIN u USING (store_id, sku_id, to_time) WHERE from_time IS NOT NULL
),
p AS (
    SELECT store_id, sku_id, coalesce(sum(length) FILTER (is_out), 0) / 3.6e9 AS hours_out,
           coalesce(sum(length) FILTER (NOT is_out), 0) / 3.6e9 AS hours_in,
           CAST(coalesce(sum(sold) FILTER (is_out), 0) AS BIGINT) AS units_out,
           CAST(coalesce(sum(sold) FILTER (NOT is_out), 0) AS BIGINT) AS units_in
    FROM t GROUP BY store_id, sku_id HAVING hours_out > 0
),
q AS (
    SELECT *, CASE WHEN hours_in > 0 THEN units_in / hours_in * hours_out - units_out END AS lost FROM p
)
SELECT store_id, q.sku_id, hours_out, hours_in, units_out, units_in,
       CASE WHEN lost < 0.000001 THEN 0 ELSE lost END AS lost_units,
       CASE WHEN lost < 0.000001 THEN 0 ELSE lost END * CAST(price AS DOUBLE) AS lost_revenue
FROM q JOIN menu_skus m ON m.sku_id = q.sku_id AND m.sku_id <> ''
