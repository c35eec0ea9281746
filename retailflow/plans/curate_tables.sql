-- Rows in each curated dataset.
WITH skus AS (SELECT sku_id, price FROM menu_skus WHERE sku_id <> ''),
discounts AS (SELECT trim(discount_code, ' ') AS discount_code FROM promo_codes WHERE discount_code <> '')
SELECT 'skus' AS table_name, (SELECT count(*) FROM skus) AS row_count
UNION ALL SELECT 'discounts', (SELECT count(*) FROM discounts)
UNION ALL SELECT 'items', (
    SELECT count(*) FROM order_lines l
    JOIN skus s ON l.sku_id = s.sku_id JOIN discounts d ON l.discount_code = d.discount_code
    WHERE l.order_id <> '' AND l.sku_id <> '' AND l.discount_code <> ''
      AND l.quantity IS NOT NULL AND l.quantity <> 0
      AND l.unit_price IS NOT NULL AND l.unit_price <> 0)
UNION ALL SELECT 'orders', (SELECT count(*) FROM order_headers WHERE order_id <> '')
UNION ALL SELECT 'inventory', (
    SELECT count(*) FROM stock_logs l JOIN skus s ON l.sku_id = s.sku_id
    WHERE l.sku_id <> '' AND l.store_id IS NOT NULL
      AND l.current_stock IS NOT NULL AND l.current_stock <> 0)
UNION ALL SELECT 'stores', (SELECT count(*) FROM store_managers)
