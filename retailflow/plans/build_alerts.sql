-- One message per low-stock alert row: store id as text, email '' when NULL, default note.
WITH newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, sku_id
                                     ORDER BY log_time DESC, id DESC) AS rn
        FROM stock_logs WHERE store_id IS NOT NULL
    ) WHERE rn = 1
),
alerts AS (
    SELECT n.store_id, CASE WHEN current_stock <= restock_threshold THEN 'CRITICAL'
                WHEN current_stock <= restock_threshold * 1.2 THEN 'LOW'
                ELSE 'NORMAL' END AS stock_status
    FROM newest n JOIN menu_skus m ON n.sku_id = m.sku_id
)
SELECT CAST(a.store_id AS VARCHAR) AS store_id, coalesce(c.email, '') AS email,
       'Low stock alert' AS note
FROM alerts a LEFT JOIN store_managers c ON a.store_id = c.store_id
WHERE a.stock_status <> 'NORMAL'
