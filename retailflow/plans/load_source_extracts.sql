-- Load status per extract, parents first: a table loads only when no row breaks a rule.
WITH menu_ok AS (
    SELECT (SELECT count(*) FROM menu_skus
            WHERE sku_id IS NULL OR item_name IS NULL OR category IS NULL OR price IS NULL
               OR length(sku_id) > 50 OR length(item_name) > 255 OR length(category) > 100) = 0
       AND (SELECT count(*) FROM (SELECT sku_id FROM menu_skus GROUP BY sku_id
                                  HAVING count(*) > 1)) = 0 AS ok
),
promo_ok AS (
    SELECT (SELECT count(*) FROM promo_codes
            WHERE discount_code IS NULL OR discount_amount IS NULL
               OR length(discount_code) > 50) = 0
       AND (SELECT count(*) FROM (SELECT discount_code FROM promo_codes GROUP BY discount_code
                                  HAVING count(*) > 1)) = 0 AS ok
),
headers_ok AS (
    SELECT (SELECT count(*) FROM order_headers
            WHERE order_id IS NULL OR customer_id IS NULL OR store_id IS NULL
               OR order_time IS NULL OR total_amount IS NULL OR length(order_id) > 50
               OR length(customer_id) > 75 OR length(store_id) > 10) = 0
       AND (SELECT count(*) FROM (SELECT order_id FROM order_headers GROUP BY order_id
                                  HAVING count(*) > 1)) = 0 AS ok
),
lines_ok AS (
    SELECT (SELECT count(*) FROM order_lines l
            WHERE l.id IS NULL OR l.order_id IS NULL OR l.sku_id IS NULL OR l.quantity IS NULL
               OR l.unit_price IS NULL OR length(l.order_id) > 50 OR length(l.sku_id) > 50
               OR length(l.discount_code) > 50
               OR (l.order_id IS NOT NULL AND NOT ((SELECT ok FROM headers_ok)
                   AND EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = l.order_id)))
               OR (l.sku_id IS NOT NULL AND NOT ((SELECT ok FROM menu_ok)
                   AND EXISTS (SELECT 1 FROM menu_skus m WHERE m.sku_id = l.sku_id)))
               OR (l.discount_code IS NOT NULL AND NOT ((SELECT ok FROM promo_ok)
                   AND EXISTS (SELECT 1 FROM promo_codes p
                               WHERE p.discount_code = l.discount_code)))) = 0
       AND (SELECT count(*) FROM (SELECT id FROM order_lines GROUP BY id
                                  HAVING count(*) > 1)) = 0 AS ok
),
stock_ok AS (
    SELECT (SELECT count(*) FROM stock_logs s
            WHERE s.id IS NULL OR s.log_time IS NULL OR s.store_id IS NULL OR s.sku_id IS NULL
               OR s.current_stock IS NULL OR s.restock_threshold IS NULL
               OR length(s.sku_id) > 50
               OR (s.sku_id IS NOT NULL AND NOT ((SELECT ok FROM menu_ok)
                   AND EXISTS (SELECT 1 FROM menu_skus m WHERE m.sku_id = s.sku_id)))) = 0
       AND (SELECT count(*) FROM (SELECT id FROM stock_logs GROUP BY id
                                  HAVING count(*) > 1)) = 0 AS ok
)
SELECT 'menu_skus' AS table_name,
       CASE WHEN (SELECT ok FROM menu_ok) THEN 'loaded' ELSE 'rejected' END AS status,
       (SELECT count(*) FROM menu_skus) AS row_count
UNION ALL SELECT 'promo_codes', CASE WHEN (SELECT ok FROM promo_ok) THEN 'loaded' ELSE 'rejected' END,
       (SELECT count(*) FROM promo_codes)
UNION ALL SELECT 'order_headers', CASE WHEN (SELECT ok FROM headers_ok) THEN 'loaded' ELSE 'rejected' END,
       (SELECT count(*) FROM order_headers)
UNION ALL SELECT 'order_lines', CASE WHEN (SELECT ok FROM lines_ok) THEN 'loaded' ELSE 'rejected' END,
       (SELECT count(*) FROM order_lines)
UNION ALL SELECT 'stock_logs', CASE WHEN (SELECT ok FROM stock_ok) THEN 'loaded' ELSE 'rejected' END,
       (SELECT count(*) FROM stock_logs)
