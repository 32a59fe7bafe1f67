SELECT DISTINCT change_id, trip_id, flight_number, seat_number, customer_id,
       (SELECT airline_key FROM $dim_airline d WHERE d.airline_id = c.airline_id) AS airline_key,
       (SELECT aircraft_key FROM $dim_aircraft d WHERE d.aircraft_id = c.aircraft_id) AS aircraft_key,
       (SELECT airport_key FROM $dim_airport d WHERE d.airport_id = c.airport_src) AS airport_src_key,
       (SELECT airport_key FROM $dim_airport d WHERE d.airport_id = c.airport_dst) AS airport_dst_key,
       strftime(departure_date, '%Y%m%d')::INTEGER AS departure_date_key,
       travel_class, price
FROM flight_booking_changes c
WHERE change_type = 'insert'
