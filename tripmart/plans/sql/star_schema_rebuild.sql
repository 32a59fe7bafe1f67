WITH described AS (
    SELECT 'flight' AS booking_type,
           rank() OVER (ORDER BY trip_id, flight_number, seat_number) AS booking_key,
           trip_id, departure_date AS day, customer_id, price,
           airline_name AS provider_name, aircraft_name,
           (SELECT city FROM airports WHERE airport_id = airport_src) AS source_city,
           (SELECT city FROM airports WHERE airport_id = airport_dst) AS destination_city
    FROM flight_bookings
    LEFT JOIN airlines USING (airline_id)
    LEFT JOIN aircrafts USING (aircraft_id)
    UNION ALL
    SELECT 'hotel', rank() OVER (ORDER BY trip_id), trip_id, check_in_date, customer_id, price,
           hotel_name, NULL, NULL, city
    FROM hotel_bookings
    LEFT JOIN hotel USING (hotel_id)
)
SELECT booking_type, booking_key, trip_id, full_date, c.customer_id, customer_country,
       provider_name, aircraft_name, source_city, destination_city, price
FROM described b
LEFT JOIN $calendar_days ON full_date = b.day
LEFT JOIN $customer_current c ON c.customer_id = b.customer_id
