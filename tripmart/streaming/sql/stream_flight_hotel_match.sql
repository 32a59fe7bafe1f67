SELECT DISTINCT f.change_id AS flight_change_id, h.change_id AS hotel_change_id, trip_id,
       f.price AS flight_price, h.price AS hotel_price, h.changed_at < f.changed_at AS hotel_first
FROM flight_booking_changes f
JOIN hotel_booking_changes h USING (trip_id)
WHERE f.change_type = 'insert' AND h.change_type = 'insert'
  AND h.changed_at BETWEEN f.changed_at - INTERVAL 24 HOURS AND f.changed_at + INTERVAL 24 HOURS
