SELECT full_date, booking_type,
       count(*) AS total_bookings, sum(price)::BIGINT AS total_revenue, avg(price) AS avg_price
FROM $all_bookings
SEMI JOIN $calendar_days USING (full_date)
GROUP BY ALL
ORDER BY ALL
