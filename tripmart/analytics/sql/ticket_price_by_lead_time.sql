WITH sold AS (
    SELECT DISTINCT change_id, travel_class, price, departure_date - changed_at::DATE AS days_ahead
    FROM flight_booking_changes
    WHERE change_type = 'insert' AND price > 0 AND departure_date IS NOT NULL
)
SELECT travel_class,
       if(days_ahead < 0, -1, days_ahead // 7)::INTEGER AS weeks_ahead,
       count(*) AS total_bookings,
       avg(price) AS avg_price
FROM sold
GROUP BY ALL
