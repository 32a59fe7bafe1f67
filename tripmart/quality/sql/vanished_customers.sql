WITH sightings AS $customer_sightings, bookings AS $all_bookings,
vanished AS (
    SELECT customer_id, max(seen_at) AS last_seen_at
    FROM sightings
    GROUP BY customer_id
    HAVING last_seen_at < (SELECT max(seen_at) FROM sightings)
)
SELECT customer_id, last_seen_at,
       count(booking_type) AS total_bookings, max(full_date) AS last_travel_date
FROM vanished
LEFT JOIN bookings USING (customer_id)
GROUP BY ALL
