WITH flown AS (
    SELECT trip_id, count(*) AS seats, count(DISTINCT flight_number) AS flights,
           min(departure_date) AS first_flight, max(departure_date) AS last_flight, sum(price) AS fares
    FROM flight_bookings
    GROUP BY trip_id
)
SELECT coalesce(f.trip_id, h.trip_id) AS trip_id,
       CASE WHEN h.trip_id IS NULL THEN 'flight_only'
            WHEN f.trip_id IS NULL THEN 'hotel_only'
            ELSE 'flight_and_hotel' END AS trip_kind,
       coalesce(seats, 0) AS seats,
       coalesce(flights, 0) AS flights,
       least(first_flight, check_in_date, check_out_date) AS start_date,
       greatest(last_flight, check_in_date, check_out_date) AS end_date,
       date_diff('day', check_in_date, check_out_date)::INTEGER AS hotel_nights,
       coalesce(fares, 0)::BIGINT AS flight_revenue,
       coalesce(price, 0)::BIGINT AS hotel_revenue,
       flight_revenue + hotel_revenue AS total_revenue
FROM flown f
FULL JOIN hotel_bookings h ON h.trip_id = f.trip_id
