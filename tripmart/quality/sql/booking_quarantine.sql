WITH bookings AS (
    SELECT 'flight' AS booking_type, *, departure_date IS NULL AS is_undated FROM flight_bookings
    UNION ALL BY NAME
    SELECT 'hotel' AS booking_type, *, check_in_date IS NULL OR check_out_date IS NULL AS is_undated
    FROM hotel_bookings
)
SELECT booking_type, trip_id, flight_number, seat_number,
       concat_ws(',',
           if(price > 0, NULL, 'bad_price'),
           if(is_undated, 'missing_date', NULL),
           if(check_out_date < check_in_date, 'reversed_stay', NULL),
           if(airport_src = airport_dst, 'same_airport', NULL),
           if(customers.customer_id IS NULL, 'unknown_customer', NULL)
       ) AS reasons
FROM bookings
LEFT JOIN customers ON customers.customer_id = bookings.customer_id
WHERE reasons <> ''
