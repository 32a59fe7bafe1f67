SELECT *
FROM (VALUES
    ('dim_aircraft', (SELECT count(*) FROM aircrafts)),
    ('dim_airline', (SELECT count(*) FROM airlines)),
    ('dim_airport', (SELECT count(*) FROM airports)),
    ('dim_hotel', (SELECT count(*) FROM hotel)),
    ('dim_customer', (SELECT count(*) FROM customers)),
    ('dim_date', (SELECT count(*) FROM $calendar_days)),
    ('fct_flight_bookings', (SELECT count(*) FROM flight_bookings)),
    ('fct_hotel_bookings', (SELECT count(*) FROM hotel_bookings)),
    ('fct_daily_bookings', (SELECT count(*) FROM $fct_daily_bookings))
) AS counted (table_name, row_count)
