WITH aged AS (
    SELECT *, year(full_date) - year(customer_birth_date) AS age
    FROM $all_bookings
    JOIN customers USING (customer_id)
)
SELECT booking_type, customer_country, customer_gender,
       if(age BETWEEN 0 AND 119, age // 10 * 10, NULL)::INTEGER AS age_band,
       count(*) AS total_bookings,
       count(DISTINCT customer_id) AS distinct_customers,
       sum(price)::BIGINT AS total_revenue,
       avg(price) AS avg_price
FROM aged
GROUP BY ALL
