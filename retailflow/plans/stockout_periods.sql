-- Longest runs of readings without stock, and the reading that ends each.
WITH r AS (
    SELECT store_id, sku_id, log_time, arg_max(current_stock, id) <= 0 AS is_out FROM stock_logs
    WHERE store_id IS NOT NULL AND current_stock IS NOT NULL GROUP BY store_id, sku_id, log_time
),
n AS (
    SELECT *, count(*) FILTER (NOT is_out) OVER (PARTITION BY store_id, sku_id ORDER BY log_time) AS run,
           min(CASE WHEN NOT is_out THEN log_time END) OVER (
               PARTITION BY store_id, sku_id ORDER BY log_time ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS back_at
    FROM r
)
SELECT store_id, sku_id, min(log_time) AS out_from, any_value(back_at) AS back_at, count(*) AS readings
FROM n WHERE is_out GROUP BY store_id, sku_id, run
