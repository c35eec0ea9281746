-- Primary-key values that are NULL or held by more than one row.
SELECT 'menu_skus' AS table_name, CAST(sku_id AS VARCHAR) AS key_value, count(*) AS row_count FROM menu_skus GROUP BY sku_id HAVING sku_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'promo_codes' AS table_name, CAST(discount_code AS VARCHAR) AS key_value, count(*) AS row_count FROM promo_codes GROUP BY discount_code HAVING discount_code IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_headers' AS table_name, CAST(order_id AS VARCHAR) AS key_value, count(*) AS row_count FROM order_headers GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'order_lines' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM order_lines GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL
SELECT 'stock_logs' AS table_name, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM stock_logs GROUP BY id HAVING id IS NULL OR count(*) > 1
