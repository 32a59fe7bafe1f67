WITH stays AS (
    SELECT check_in_date, price, date_diff('day', check_in_date, check_out_date) AS nights
    FROM hotel_bookings
    WHERE check_in_date IN $calendar_days
)
SELECT year(check_in_date)::INTEGER AS year,
       month(check_in_date)::INTEGER AS month,
       count(*) AS total_bookings,
       avg(price) AS avg_price,
       sum(price) FILTER (nights > 0) / sum(nights) FILTER (nights > 0 AND price IS NOT NULL) AS price_per_night
FROM stays
GROUP BY ALL
ORDER BY ALL
