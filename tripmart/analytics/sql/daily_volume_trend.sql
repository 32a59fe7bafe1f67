SELECT full_date, booking_type,
       bookings AS total_bookings,
       avg(bookings) OVER week AS avg_bookings_7d,
       sum(revenue) OVER four_weeks / nullif(sum(priced) OVER four_weeks, 0) AS avg_price_28d,
       (sum(revenue) OVER year_so_far)::BIGINT AS revenue_ytd
FROM $daily_series
WINDOW week AS (PARTITION BY booking_type ORDER BY full_date RANGE INTERVAL 6 DAYS PRECEDING),
       four_weeks AS (PARTITION BY booking_type ORDER BY full_date RANGE INTERVAL 27 DAYS PRECEDING),
       year_so_far AS (PARTITION BY booking_type, year(full_date) ORDER BY full_date)
