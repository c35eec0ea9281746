-- Header x line x menu on raw values, with weekday (Sunday = 1), hour and net line total.
SELECT o.order_id, o.customer_id, o.store_id, o.order_time,
       CAST(dayofweek(o.order_time) + 1 AS INTEGER) AS day_of_week,
       CAST(hour(o.order_time) AS INTEGER) AS hour_of_day, o.total_amount, l.sku_id,
       m.item_name, m.category, l.quantity, l.unit_price, l.discount_code, l.discount_amount,
       CAST(l.quantity * l.unit_price - l.discount_amount AS DOUBLE) AS item_total
FROM order_headers o
JOIN order_lines l ON o.order_id = l.order_id
JOIN menu_skus m ON l.sku_id = m.sku_id
