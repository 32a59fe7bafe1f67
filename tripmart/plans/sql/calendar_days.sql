-- Every day from the earliest departure or check-in through the latest departure or check-out.
WITH starts AS (
    SELECT departure_date AS day FROM flight_bookings UNION SELECT check_in_date FROM hotel_bookings
), ends AS (
    SELECT departure_date AS day FROM flight_bookings UNION SELECT check_out_date FROM hotel_bookings
), span AS (
    SELECT (SELECT min(day) FROM starts) AS first_day, (SELECT max(day) FROM ends) AS last_day
)
SELECT first_day + unnest(range(last_day - first_day + 1))::INTEGER AS full_date
FROM span
