-- Flights and hotel stays as one list, dated by departure and by check-in.
SELECT 'flight' AS booking_type, departure_date AS full_date, trip_id, customer_id, price
FROM flight_bookings
UNION ALL
SELECT 'hotel', check_in_date, trip_id, customer_id, price
FROM hotel_bookings
