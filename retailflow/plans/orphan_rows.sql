-- Child rows whose non-NULL reference matches no parent row.
SELECT 'order_lines.order_id' AS reference, c.id AS row_id, c.order_id AS key_value FROM order_lines c WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM order_headers p WHERE p.order_id = c.order_id)
UNION ALL
SELECT 'order_lines.sku_id' AS reference, c.id AS row_id, c.sku_id AS key_value FROM order_lines c WHERE c.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_skus p WHERE p.sku_id = c.sku_id)
UNION ALL
SELECT 'order_lines.discount_code' AS reference, c.id AS row_id, c.discount_code AS key_value FROM order_lines c WHERE c.discount_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM promo_codes p WHERE p.discount_code = c.discount_code)
UNION ALL
SELECT 'stock_logs.sku_id' AS reference, c.id AS row_id, c.sku_id AS key_value FROM stock_logs c WHERE c.sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_skus p WHERE p.sku_id = c.sku_id)
