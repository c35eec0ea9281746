-- Stores whose revenue on 2024-01-30 fell short of their daily target.
WITH h AS (
    SELECT DISTINCT * FROM order_headers
    WHERE order_time >= TIMESTAMP '2024-01-30 00:00:00'
      AND order_time < TIMESTAMP '2024-01-31 00:00:00'
),
r AS (
    SELECT TRY_CAST(trim(store_id, ' ') AS INTEGER) AS store_id, sum(total_amount) AS revenue
    FROM h GROUP BY 1
)
SELECT t.store_id, CAST(coalesce(r.revenue, 0) AS DOUBLE) AS revenue,
       CAST(t.daily_target AS DOUBLE) AS daily_target,
       CAST(t.daily_target - coalesce(r.revenue, 0) AS DOUBLE) AS shortfall
FROM store_targets t LEFT JOIN r ON t.store_id = r.store_id
WHERE t.daily_target IS NOT NULL AND coalesce(r.revenue, 0) < t.daily_target
