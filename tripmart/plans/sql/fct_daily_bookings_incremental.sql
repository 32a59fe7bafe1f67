-- A full recount of the bookings that remain after all changes.
WITH remaining AS (
    SELECT departure_date AS full_date, 'flight' AS booking_type, price FROM $flight_bookings_merge
    UNION ALL
    SELECT check_in_date, 'hotel', price FROM $merged_hotel_bookings
)
SELECT full_date, booking_type,
       count(*) AS total_bookings, sum(price)::BIGINT AS total_revenue, avg(price) AS avg_price
FROM remaining
GROUP BY ALL
