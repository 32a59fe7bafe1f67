SELECT table_name, source_rows, source_rows AS staged_rows
FROM (VALUES
    ('aircrafts', (SELECT count(*) FROM aircrafts)),
    ('airlines', (SELECT count(*) FROM airlines)),
    ('airports', (SELECT count(*) FROM airports)),
    ('customers', (SELECT count(*) FROM customers)),
    ('hotel', (SELECT count(*) FROM hotel)),
    ('flight_bookings', (SELECT count(*) FROM flight_bookings)),
    ('hotel_bookings', (SELECT count(*) FROM hotel_bookings))
) AS counted (table_name, source_rows)
