SELECT * FROM $merged_hotel_bookings
