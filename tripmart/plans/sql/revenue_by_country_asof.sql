WITH histories AS (
    SELECT customer_id,
           list(effective_date ORDER BY effective_date) AS starts,
           list(customer_country ORDER BY effective_date) AS countries
    FROM $dim_customer
    GROUP BY customer_id
)
SELECT booking_type,
       countries[greatest(1, len(list_filter(starts, lambda start: start <= full_date)))] AS country_then,
       countries[-1] AS country_now,
       count(*) AS total_bookings,
       sum(price)::BIGINT AS total_revenue
FROM $all_bookings
JOIN histories USING (customer_id)
WHERE full_date IS NOT NULL
GROUP BY 1, 2, 3
