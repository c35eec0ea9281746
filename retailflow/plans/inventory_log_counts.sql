-- Readings per store for the five smallest store ids.
SELECT store_id, count(*) AS log_count
FROM stock_logs WHERE store_id IS NOT NULL
GROUP BY store_id ORDER BY store_id LIMIT 5
