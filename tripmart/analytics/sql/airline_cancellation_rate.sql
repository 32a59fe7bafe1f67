WITH latest AS (
    SELECT *, change_type IS NOT DISTINCT FROM 'delete' AS is_cancelled
    FROM (SELECT * FROM flight_bookings UNION ALL BY NAME SELECT * FROM flight_booking_changes)
    QUALIFY row_number() OVER (
        PARTITION BY trip_id, flight_number, seat_number ORDER BY change_id DESC NULLS LAST
    ) = 1
)
SELECT airline_id,
       year(departure_date)::INTEGER AS year,
       month(departure_date)::INTEGER AS month,
       count(*) AS total_bookings,
       count(*) FILTER (is_cancelled) AS cancelled_bookings,
       coalesce(sum(price) FILTER (is_cancelled), 0)::BIGINT AS cancelled_revenue,
       avg(is_cancelled::INTEGER) AS cancellation_rate
FROM latest
WHERE airline_id IS NOT NULL AND departure_date IS NOT NULL
GROUP BY ALL
