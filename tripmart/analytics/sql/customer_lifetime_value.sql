SELECT customer_id,
       count(*) FILTER (booking_type = 'flight') AS flight_rows,
       count(*) FILTER (booking_type = 'hotel') AS hotel_rows,
       count(DISTINCT trip_id) AS trips,
       coalesce(sum(price), 0)::BIGINT AS total_spend,
       min(full_date) AS first_date,
       max(full_date) AS last_date,
       rank() OVER (ORDER BY coalesce(sum(price), 0) DESC) AS spend_rank
FROM customers
LEFT JOIN $all_bookings USING (customer_id)
GROUP BY customer_id
