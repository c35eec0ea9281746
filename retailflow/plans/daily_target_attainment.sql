-- Per store with a target and each day it sold: revenue against the daily target.
WITH daily AS (
    SELECT TRY_CAST(trim(store_id, ' ') AS INTEGER) AS store_id,
           CAST(order_time AS DATE) AS order_date, sum(total_amount) AS revenue
    FROM (SELECT DISTINCT * FROM order_headers)
    GROUP BY 1, 2
)
SELECT d.store_id, d.order_date, CAST(coalesce(d.revenue, 0) AS DOUBLE) AS revenue,
       CAST(t.daily_target AS DOUBLE) AS daily_target,
       CASE WHEN t.daily_target = 0 THEN NULL
            ELSE CAST(coalesce(d.revenue, 0) AS DOUBLE) / CAST(t.daily_target AS DOUBLE) END
           AS attainment,
       coalesce(d.revenue, 0) >= t.daily_target AS met
FROM daily d JOIN store_targets t ON d.store_id = t.store_id
WHERE t.daily_target IS NOT NULL
