WITH remaining AS $merged_hotel_bookings,
numbered AS (
    SELECT trip_id,
           rank() OVER (ORDER BY min(is_new), trip_id) AS hotel_booking_key
    FROM (SELECT trip_id, false AS is_new FROM hotel_bookings UNION SELECT trip_id, true FROM remaining)
    GROUP BY trip_id
), customer_keys AS (
    SELECT customer_id, rank() OVER (ORDER BY customer_id) AS customer_key FROM customers
)
SELECT hotel_booking_key, trip_id, customer_key, hotel_key,
       strftime(check_in_date, '%Y%m%d')::INTEGER AS check_in_date_key,
       strftime(check_out_date, '%Y%m%d')::INTEGER AS check_out_date_key,
       price, breakfast_included,
       date_diff('day', check_in_date, check_out_date)::INTEGER AS stay_duration_days
FROM remaining
JOIN numbered USING (trip_id)
LEFT JOIN customer_keys USING (customer_id)
LEFT JOIN $dim_hotel USING (hotel_id)
