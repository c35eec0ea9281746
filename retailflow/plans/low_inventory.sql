-- Latest readings (ties kept) with item details and stock status.
WITH ranked AS (
    SELECT *, max(log_time) OVER (PARTITION BY store_id, sku_id) AS newest_time
    FROM stock_logs WHERE store_id IS NOT NULL
)
SELECT r.store_id, r.sku_id, m.item_name, m.category, r.current_stock, r.restock_threshold,
       r.log_time, CASE WHEN current_stock <= restock_threshold THEN 'CRITICAL'
              WHEN current_stock <= restock_threshold * 1.2 THEN 'LOW'
              ELSE 'NORMAL' END AS stock_status
FROM ranked r JOIN menu_skus m ON r.sku_id = m.sku_id
WHERE r.log_time = r.newest_time
