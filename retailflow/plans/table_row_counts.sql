-- Rows stored in each source table.
SELECT 'menu_skus' AS table_name, count(*) AS row_count FROM menu_skus
UNION ALL SELECT 'promo_codes', count(*) FROM promo_codes
UNION ALL SELECT 'order_headers', count(*) FROM order_headers
UNION ALL SELECT 'order_lines', count(*) FROM order_lines
UNION ALL SELECT 'stock_logs', count(*) FROM stock_logs
