WITH layers AS (
    SELECT booking_type, unnest(['staging', 'fact', 'daily', 'report']) AS layer
    FROM (VALUES ('flight'), ('hotel')) AS types (booking_type)
), followed AS (
    SELECT booking_type, layer, trip_id, price, layer = 'report' AND days.full_date IS NULL AS is_lost
    FROM layers
    LEFT JOIN $all_bookings AS bookings USING (booking_type)
    LEFT JOIN $calendar_days AS days ON days.full_date = bookings.full_date
)
SELECT booking_type, layer,
       count(trip_id) FILTER (NOT is_lost) AS total_bookings,
       coalesce(sum(price) FILTER (NOT is_lost), 0)::BIGINT AS total_revenue,
       count(trip_id) FILTER (is_lost) AS missing_bookings,
       coalesce(sum(price) FILTER (is_lost), 0)::BIGINT AS missing_revenue
FROM followed
GROUP BY ALL
