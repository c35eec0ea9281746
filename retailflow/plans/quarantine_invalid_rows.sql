-- Every order line with the first failing check, or NULL when clean.
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY created_at) AS copy_no FROM order_lines
)
SELECT id,
       CASE WHEN copy_no > 1 THEN 'repeated_row'
            WHEN order_id IS NULL OR sku_id IS NULL OR quantity IS NULL OR unit_price IS NULL
                 THEN 'missing_value'
            WHEN NOT EXISTS (SELECT 1 FROM order_headers h WHERE h.order_id = n.order_id)
                 THEN 'unknown_order'
            WHEN NOT EXISTS (SELECT 1 FROM menu_skus m WHERE m.sku_id = n.sku_id)
                 THEN 'unknown_sku'
            WHEN discount_code IS NOT NULL
                 AND NOT EXISTS (SELECT 1 FROM promo_codes p WHERE p.discount_code = n.discount_code)
                 THEN 'unknown_code'
       END AS reason
FROM numbered n
