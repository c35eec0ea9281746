-- The third-highest day of the 56 before 2024-01-30 is not exceeded on 54 of them.
WITH s AS (
    SELECT CAST(h.order_time AS DATE) AS day, TRY_CAST(trim(h.store_id, ' ') AS INTEGER) AS store_id, l.sku_id,
           greatest(coalesce(sum(l.quantity), 0), 0) AS units
    FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM order_headers) h USING (order_id)
    WHERE order_time >= '2023-12-05' AND order_time < '2024-01-30' GROUP BY 1, 2, 3
),
t AS (
    SELECT store_id, sku_id, coalesce(list_reverse_sort(list(units))[3], 0) AS threshold
    FROM s WHERE store_id IS NOT NULL GROUP BY 1, 2
),
r AS (
    SELECT store_id, sku_id, arg_max(struct_pack(v := restock_threshold), (log_time, id)).v AS current_threshold
    FROM stock_logs WHERE store_id IS NOT NULL GROUP BY 1, 2
)
SELECT store_id, sku_id, CAST(coalesce(threshold, 0) AS BIGINT) AS recommended_threshold, current_threshold
FROM t FULL JOIN r USING (store_id, sku_id)
WHERE sku_id <> '' AND sku_id IN (SELECT sku_id FROM menu_skus)
