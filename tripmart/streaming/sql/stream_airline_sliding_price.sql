WITH sold AS (
    SELECT DISTINCT change_id, airline_id, price,
           changed_at::DATE - unnest(range(7))::INTEGER AS window_start
    FROM flight_booking_changes
    WHERE change_type = 'insert' AND airline_id IS NOT NULL AND price > 0
)
SELECT airline_id, window_start, count(*) AS total_bookings, avg(price) AS avg_price
FROM sold
GROUP BY ALL
