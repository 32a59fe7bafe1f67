WITH activity AS (
    SELECT customer_id, full_date,
           date_trunc('month', min(full_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM $all_bookings
    WHERE customer_id IS NOT NULL AND full_date IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM activity GROUP BY ALL
)
SELECT cohort_month,
       date_diff('month', cohort_month, full_date)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM activity
JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
