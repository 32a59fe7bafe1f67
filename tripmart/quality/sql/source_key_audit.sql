WITH keyed (table_name, key, content) AS (
    SELECT 'aircrafts', [aircraft_id], to_json(t) FROM aircrafts t
    UNION ALL SELECT 'airlines', [airline_id::VARCHAR], to_json(t) FROM airlines t
    UNION ALL SELECT 'airports', [airport_id::VARCHAR], to_json(t) FROM airports t
    UNION ALL SELECT 'customers', [customer_id::VARCHAR], to_json(t) FROM customers t
    UNION ALL SELECT 'hotel', [hotel_id::VARCHAR], to_json(t) FROM hotel t
    UNION ALL SELECT 'hotel_bookings', [trip_id::VARCHAR], to_json(t) FROM hotel_bookings t
    UNION ALL SELECT 'flight_bookings', [trip_id::VARCHAR, flight_number, seat_number], to_json(t)
              FROM flight_bookings t
    UNION ALL SELECT 'customer_extracts', [customer_id::VARCHAR, extracted_at::VARCHAR], to_json(t)
              FROM customer_extracts t
    UNION ALL SELECT 'hotel_extracts', [hotel_id::VARCHAR, extracted_at::VARCHAR], to_json(t)
              FROM hotel_extracts t
    UNION ALL SELECT 'flight_booking_changes', [change_id::VARCHAR], to_json(t)
              FROM flight_booking_changes t
    UNION ALL SELECT 'hotel_booking_changes', [change_id::VARCHAR], to_json(t)
              FROM hotel_booking_changes t
), per_key AS (
    SELECT table_name, list_count(key) = len(key) AS is_filled,
           count(*) AS copies, count(DISTINCT content) AS variants
    FROM keyed
    GROUP BY table_name, key
), declared (table_name) AS (
    SELECT unnest(['aircrafts', 'airlines', 'airports', 'customers', 'hotel', 'hotel_bookings',
                   'flight_bookings', 'customer_extracts', 'hotel_extracts',
                   'flight_booking_changes', 'hotel_booking_changes'])
)
SELECT table_name,
       coalesce(sum(copies), 0)::BIGINT AS total_rows,
       coalesce(sum(copies) FILTER (NOT is_filled), 0)::BIGINT AS null_key_rows,
       coalesce(sum(copies - 1) FILTER (is_filled), 0)::BIGINT AS repeated_rows,
       count(*) FILTER (is_filled AND variants > 1) AS conflicting_keys
FROM declared
LEFT JOIN per_key USING (table_name)
GROUP BY table_name
