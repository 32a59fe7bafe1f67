SELECT booking_type,
       month(full_date)::INTEGER AS month,
       dayofweek(full_date)::INTEGER AS day_of_week,
       isodow(full_date) >= 6 AS is_weekend,
       count(*) AS calendar_days,
       sum(bookings)::BIGINT AS total_bookings,
       avg(bookings) AS bookings_per_day,
       sum(revenue) / nullif(sum(priced), 0) AS avg_price
FROM $daily_series
GROUP BY ALL
