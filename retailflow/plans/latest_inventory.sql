-- Readings at the newest log time of each store and SKU, ties kept.
WITH ranked AS (
    SELECT *, max(log_time) OVER (PARTITION BY store_id, sku_id) AS newest_time
    FROM stock_logs WHERE store_id IS NOT NULL
)
SELECT id, log_time, store_id, sku_id, current_stock, restock_threshold, created_at
FROM ranked WHERE log_time = newest_time
