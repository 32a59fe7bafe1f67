-- The hotel bookings after all changes, each with the change that decided it.
SELECT * EXCLUDE (change_id, change_type, changed_at, received_at), change_id AS last_change_id
FROM (SELECT * FROM hotel_bookings UNION ALL BY NAME SELECT * FROM hotel_booking_changes)
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_type IS DISTINCT FROM 'delete'
