-- Per ruled column: NULLs in a required column and text over its length limit.
SELECT 'menu_skus' AS table_name, 'sku_id' AS column_name, CAST(count(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(sku_id) > 50) AS BIGINT) AS long_rows FROM menu_skus
UNION ALL
SELECT 'menu_skus' AS table_name, 'item_name' AS column_name, CAST(count(*) FILTER (WHERE item_name IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(item_name) > 255) AS BIGINT) AS long_rows FROM menu_skus
UNION ALL
SELECT 'menu_skus' AS table_name, 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(category) > 100) AS BIGINT) AS long_rows FROM menu_skus
UNION ALL
SELECT 'menu_skus' AS table_name, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM menu_skus
UNION ALL
SELECT 'promo_codes' AS table_name, 'discount_code' AS column_name, CAST(count(*) FILTER (WHERE discount_code IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(discount_code) > 50) AS BIGINT) AS long_rows FROM promo_codes
UNION ALL
SELECT 'promo_codes' AS table_name, 'discount_amount' AS column_name, CAST(count(*) FILTER (WHERE discount_amount IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM promo_codes
UNION ALL
SELECT 'order_headers' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(order_id) > 50) AS BIGINT) AS long_rows FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'customer_id' AS column_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(customer_id) > 75) AS BIGINT) AS long_rows FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(store_id) > 10) AS BIGINT) AS long_rows FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'order_time' AS column_name, CAST(count(*) FILTER (WHERE order_time IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM order_headers
UNION ALL
SELECT 'order_headers' AS table_name, 'total_amount' AS column_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(order_id) > 50) AS BIGINT) AS long_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'sku_id' AS column_name, CAST(count(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(sku_id) > 50) AS BIGINT) AS long_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'unit_price' AS column_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM order_lines
UNION ALL
SELECT 'order_lines' AS table_name, 'discount_code' AS column_name, CAST(0 AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(discount_code) > 50) AS BIGINT) AS long_rows FROM order_lines
UNION ALL
SELECT 'stock_logs' AS table_name, 'log_time' AS column_name, CAST(count(*) FILTER (WHERE log_time IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM stock_logs
UNION ALL
SELECT 'stock_logs' AS table_name, 'store_id' AS column_name, CAST(count(*) FILTER (WHERE store_id IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM stock_logs
UNION ALL
SELECT 'stock_logs' AS table_name, 'sku_id' AS column_name, CAST(count(*) FILTER (WHERE sku_id IS NULL) AS BIGINT) AS null_rows, CAST(count(*) FILTER (WHERE length(sku_id) > 50) AS BIGINT) AS long_rows FROM stock_logs
UNION ALL
SELECT 'stock_logs' AS table_name, 'current_stock' AS column_name, CAST(count(*) FILTER (WHERE current_stock IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM stock_logs
UNION ALL
SELECT 'stock_logs' AS table_name, 'restock_threshold' AS column_name, CAST(count(*) FILTER (WHERE restock_threshold IS NULL) AS BIGINT) AS null_rows, CAST(0 AS BIGINT) AS long_rows FROM stock_logs
