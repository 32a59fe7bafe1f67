WITH loaded AS (
    SELECT full_date, booking_type, count(*) AS total_bookings, sum(price)::BIGINT AS total_revenue
    FROM $all_bookings
    GROUP BY ALL
)
SELECT coalesce(loaded.full_date, changed.full_date) AS full_date,
       coalesce(loaded.booking_type, changed.booking_type) AS booking_type,
       coalesce(loaded.total_bookings, 0) AS bookings_before,
       coalesce(changed.total_bookings, 0) AS bookings_after,
       coalesce(loaded.total_revenue, 0) AS revenue_before,
       coalesce(changed.total_revenue, 0) AS revenue_after
FROM loaded
FULL JOIN $fct_daily_bookings_incremental AS changed
    ON changed.full_date IS NOT DISTINCT FROM loaded.full_date
   AND changed.booking_type = loaded.booking_type
WHERE bookings_before != bookings_after OR revenue_before != revenue_after
