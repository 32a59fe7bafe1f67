SELECT * FROM flight_bookings
