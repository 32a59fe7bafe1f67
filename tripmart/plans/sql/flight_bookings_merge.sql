SELECT * EXCLUDE (change_id, change_type, changed_at, received_at)
FROM (SELECT * FROM flight_bookings UNION ALL BY NAME SELECT * FROM flight_booking_changes)
QUALIFY row_number() OVER (
            PARTITION BY trip_id, flight_number, seat_number ORDER BY change_id DESC NULLS LAST
        ) = 1
    AND change_type IS DISTINCT FROM 'delete'
