SELECT full_date, booking_type,
       count(*) AS total_bookings, sum(price)::BIGINT AS total_revenue, avg(price) AS avg_price
FROM $all_bookings
GROUP BY ALL
