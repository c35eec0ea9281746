-- Lines left after deleting orders before 2023-11-08 (cascade) and code RAIN4 (set NULL);
-- deleting SKU0001 is refused while referenced, which changes no line.
SELECT l.id, l.order_id, l.sku_id, l.quantity, l.unit_price,
       CASE WHEN l.discount_code = 'RAIN4' THEN NULL ELSE l.discount_code END AS discount_code,
       l.discount_amount, l.created_at
FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM order_headers h
                  WHERE h.order_id = l.order_id AND h.order_time < TIMESTAMP '2023-11-08 00:00:00')
