WITH versions AS $dim_customer, calendar AS $dim_date
SELECT rank() OVER (ORDER BY trip_id) AS hotel_booking_key,
       trip_id,
       (SELECT max(customer_key) FROM versions d WHERE d.customer_id = b.customer_id) AS customer_key,
       (SELECT hotel_key FROM $dim_hotel d WHERE d.hotel_id = b.hotel_id) AS hotel_key,
       (SELECT date_key FROM calendar WHERE full_date = b.check_in_date) AS check_in_date_key,
       (SELECT date_key FROM calendar WHERE full_date = b.check_out_date) AS check_out_date_key,
       price, breakfast_included,
       date_diff('day', check_in_date, check_out_date)::INTEGER AS stay_duration_days
FROM hotel_bookings b
