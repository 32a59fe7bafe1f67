-- Versions that have begun come first, latest on top; failing those, the earliest of the others.
SELECT trip_id, flight_number, seat_number, b.customer_id, departure_date,
       customer_key, customer_country, is_current
FROM flight_bookings b
LEFT JOIN $dim_customer v ON v.customer_id = if(departure_date IS NULL, NULL, b.customer_id)
QUALIFY row_number() OVER (
    PARTITION BY trip_id, flight_number, seat_number
    ORDER BY if(effective_date <= departure_date, effective_date, NULL) DESC NULLS LAST, effective_date
) = 1
