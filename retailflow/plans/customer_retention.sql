-- Active customers per first-order week and weeks since.
WITH o AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('week', order_time) AS DATE) AS week
    FROM order_headers WHERE customer_id <> ''
),
f AS (
    SELECT customer_id, min(week) AS cohort_week FROM o GROUP BY customer_id
),
s AS (
    SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY cohort_week
)
SELECT s.cohort_week, CAST((week - s.cohort_week) // 7 AS INTEGER) AS weeks_since,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM o JOIN f USING (customer_id) JOIN s ON s.cohort_week = f.cohort_week
GROUP BY s.cohort_week, week, cohort_size
