-- Distinct header order ids that appear on at least one line.
SELECT count(DISTINCT h.order_id) AS orders_with_items
FROM order_headers h
WHERE EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = h.order_id)
