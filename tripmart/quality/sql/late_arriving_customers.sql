WITH first_seen AS (
    SELECT DISTINCT customer_id, extracted_at AS first_seen_at, customer_country
    FROM customer_extracts
    QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY customer_id)
)
SELECT customer_id,
       count(*) FILTER (booking_type = 'flight') AS flight_rows,
       count(*) FILTER (booking_type = 'hotel') AS hotel_rows,
       sum(price)::BIGINT AS total_revenue,
       first_seen_at, customer_country
FROM $all_bookings
ANTI JOIN customers USING (customer_id)
LEFT JOIN first_seen USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
