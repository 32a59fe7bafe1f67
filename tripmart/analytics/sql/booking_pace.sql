WITH states AS (
    SELECT 'flight' AS booking_type, departure_date AS day, * FROM flight_bookings
    UNION ALL BY NAME
    SELECT 'flight' AS booking_type, departure_date AS day, * FROM flight_booking_changes
    UNION ALL BY NAME
    SELECT 'hotel' AS booking_type, check_in_date AS day, * FROM hotel_bookings
    UNION ALL BY NAME
    SELECT 'hotel' AS booking_type, check_in_date AS day, * FROM hotel_booking_changes
), on_the_books AS (
    SELECT as_of_date, booking_type, date_trunc('month', day)::DATE AS travel_month, price, is_today
    FROM (SELECT DISTINCT changed_at::DATE AS as_of_date FROM states WHERE change_id IS NOT NULL),
         (VALUES (true), (false)) AS both_days(is_today), states
    WHERE change_id IS NULL OR changed_at::DATE < as_of_date + is_today::INTEGER
    QUALIFY row_number() OVER (
                PARTITION BY as_of_date, is_today, booking_type, trip_id, flight_number, seat_number
                ORDER BY change_id DESC NULLS LAST
            ) = 1
        AND change_type IS DISTINCT FROM 'delete'
)
SELECT as_of_date, booking_type, travel_month,
       count(*) FILTER (is_today) AS total_bookings,
       count(*) FILTER (is_today) - count(*) FILTER (NOT is_today) AS net_pickup,
       (sum(price) FILTER (is_today))::BIGINT AS total_revenue,
       avg(price) FILTER (is_today) AS avg_price
FROM on_the_books
GROUP BY ALL
HAVING total_bookings > 0
