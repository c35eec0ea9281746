-- End-of-day stock per store and SKU until 2024-01-30, one row per day with readings and how long it holds.
WITH daily AS (
    SELECT * FROM (
        SELECT store_id, sku_id, CAST(log_time AS DATE) AS log_date, current_stock,
               restock_threshold,
               row_number() OVER (PARTITION BY store_id, sku_id, CAST(log_time AS DATE)
                                  ORDER BY log_time DESC, id DESC) AS rn
        FROM stock_logs
        WHERE store_id IS NOT NULL AND log_time < TIMESTAMP '2024-01-31 00:00:00'
    ) WHERE rn = 1
),
spans AS (
    SELECT *, coalesce(CAST(lead(log_date) OVER (PARTITION BY store_id, sku_id ORDER BY log_date)
                            - INTERVAL 1 DAY AS DATE), DATE '2024-01-30') AS until
    FROM daily
)
SELECT store_id, sku_id, log_date AS first_day, until AS last_day, current_stock, restock_threshold
FROM spans
