SELECT rank() OVER (ORDER BY date_key NULLS LAST, booking_type) AS daily_booking_key,
       date_key, booking_type,
       count(*) AS total_bookings, sum(price)::BIGINT AS total_revenue, avg(price) AS avg_price
FROM $all_bookings
LEFT JOIN $dim_date USING (full_date)
GROUP BY date_key, booking_type
