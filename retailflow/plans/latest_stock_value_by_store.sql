-- Per store: SKUs, units and list-price value at the newest readings.
WITH skus AS (
    SELECT sku_id, trim(lower(item_name), ' ') AS item_name,
           trim(lower(category), ' ') AS category, price
    FROM menu_skus WHERE sku_id <> ''
),
newest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY store_id, sku_id
                                     ORDER BY log_time DESC, id DESC) AS rn
        FROM stock_logs WHERE store_id IS NOT NULL
    ) WHERE rn = 1
)
SELECT n.store_id, count(*) AS skus, CAST(sum(n.current_stock) AS BIGINT) AS stock_units,
       CAST(sum(n.current_stock * s.price) AS DOUBLE) AS stock_value
FROM newest n JOIN skus s ON n.sku_id = s.sku_id
GROUP BY n.store_id
