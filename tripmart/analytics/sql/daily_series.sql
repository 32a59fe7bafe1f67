-- Every calendar day and booking type, with the day's bookings, prices and revenue.
SELECT full_date, booking_type,
       count(trip_id) AS bookings, count(price) AS priced, coalesce(sum(price), 0) AS revenue
FROM (SELECT full_date, unnest(['flight', 'hotel']) AS booking_type FROM $calendar_days)
LEFT JOIN $all_bookings USING (full_date, booking_type)
GROUP BY ALL
