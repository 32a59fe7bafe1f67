WITH versions AS $dim_customer
SELECT rank() OVER (ORDER BY trip_id, flight_number, seat_number) AS flight_booking_key,
       trip_id, flight_number, seat_number,
       (SELECT max(customer_key) FROM versions d WHERE d.customer_id = b.customer_id) AS customer_key,
       (SELECT airline_key FROM $dim_airline d WHERE d.airline_id = b.airline_id) AS airline_key,
       (SELECT aircraft_key FROM $dim_aircraft d WHERE d.aircraft_id = b.aircraft_id) AS aircraft_key,
       (SELECT airport_key FROM $dim_airport d WHERE d.airport_id = b.airport_src) AS airport_src_key,
       (SELECT airport_key FROM $dim_airport d WHERE d.airport_id = b.airport_dst) AS airport_dst_key,
       strftime(departure_date, '%Y%m%d')::INTEGER AS departure_date_key,
       departure_time, flight_duration, travel_class, price
FROM flight_bookings b
