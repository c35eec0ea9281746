-- Curated stock readings with list price and stock value.
WITH skus AS (
    SELECT sku_id, trim(lower(item_name), ' ') AS item_name,
           trim(lower(category), ' ') AS category, price
    FROM menu_skus WHERE sku_id <> ''
)
SELECT l.id, l.log_time, l.store_id, l.sku_id, l.current_stock AS stock_qty,
       l.restock_threshold, l.created_at, CAST(s.price AS DOUBLE) AS price,
       CAST(l.current_stock * s.price AS DOUBLE) AS stock_value
FROM stock_logs l JOIN skus s ON l.sku_id = s.sku_id
WHERE l.sku_id <> '' AND l.store_id IS NOT NULL
  AND l.current_stock IS NOT NULL AND l.current_stock <> 0
