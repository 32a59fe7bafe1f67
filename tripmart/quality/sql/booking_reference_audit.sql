WITH checked (table_name, column_name, id, is_known) AS (
    SELECT 'flight_bookings', 'customer_id', customer_id::VARCHAR,
           customer_id IN (SELECT customer_id FROM customers) FROM flight_bookings
    UNION ALL
    SELECT 'flight_bookings', 'airline_id', airline_id::VARCHAR,
           airline_id IN (SELECT airline_id FROM airlines) FROM flight_bookings
    UNION ALL
    SELECT 'flight_bookings', 'aircraft_id', aircraft_id,
           aircraft_id IN (SELECT aircraft_id FROM aircrafts) FROM flight_bookings
    UNION ALL
    SELECT 'flight_bookings', 'airport_src', airport_src::VARCHAR,
           airport_src IN (SELECT airport_id FROM airports) FROM flight_bookings
    UNION ALL
    SELECT 'flight_bookings', 'airport_dst', airport_dst::VARCHAR,
           airport_dst IN (SELECT airport_id FROM airports) FROM flight_bookings
    UNION ALL
    SELECT 'hotel_bookings', 'customer_id', customer_id::VARCHAR,
           customer_id IN (SELECT customer_id FROM customers) FROM hotel_bookings
    UNION ALL
    SELECT 'hotel_bookings', 'hotel_id', hotel_id::VARCHAR,
           hotel_id IN (SELECT hotel_id FROM hotel) FROM hotel_bookings
), audited (table_name, column_name) AS (
    SELECT 'flight_bookings', unnest(['customer_id', 'airline_id', 'aircraft_id', 'airport_src', 'airport_dst'])
    UNION ALL
    SELECT 'hotel_bookings', unnest(['customer_id', 'hotel_id'])
)
SELECT audited.table_name, audited.column_name,
       count(checked.table_name) AS total_rows,
       count(checked.table_name) - count(id) AS null_rows,
       count(id) FILTER (NOT is_known) AS orphan_rows,
       count(DISTINCT id) FILTER (NOT is_known) AS orphan_values
FROM audited
LEFT JOIN checked USING (table_name, column_name)
GROUP BY ALL
