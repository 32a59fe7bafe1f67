WITH bookings AS (
    SELECT 'flight' AS booking_type, trip_id, flight_number, seat_number, departure_date AS day,
           departure_date AS last_day, customer_id, price,
           (SELECT airline_id FROM airlines a WHERE a.airline_id = b.airline_id) AS provider_id
    FROM $flight_bookings_merge b
    UNION ALL
    SELECT 'hotel', trip_id, NULL, NULL, check_in_date, check_out_date, customer_id, price,
           (SELECT hotel_id FROM hotel h WHERE h.hotel_id = b.hotel_id)
    FROM $merged_hotel_bookings b
)
SELECT booking_type,
       rank() OVER (PARTITION BY booking_type ORDER BY trip_id, flight_number, seat_number)
           AS booking_key,
       trip_id, flight_number, seat_number,
       CASE WHEN day <= max(last_day) OVER () THEN day END AS full_date,
       (SELECT customer_id FROM customers c WHERE c.customer_id = b.customer_id) AS customer_id,
       provider_id, price
FROM bookings b
