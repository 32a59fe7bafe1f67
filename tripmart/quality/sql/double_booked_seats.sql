WITH sales AS (
    SELECT *, min(trip_id) OVER (PARTITION BY airline_id, flight_number, departure_date, seat_number) AS first_trip_id
    FROM flight_bookings
    WHERE airline_id IS NOT NULL AND departure_date IS NOT NULL
)
SELECT airline_id, flight_number, departure_date, seat_number,
       count(*) AS total_bookings,
       count(DISTINCT customer_id) AS distinct_customers,
       first_trip_id,
       coalesce(sum(price) FILTER (trip_id <> first_trip_id), 0)::BIGINT AS excess_revenue
FROM sales
GROUP BY ALL
HAVING count(*) > 1
