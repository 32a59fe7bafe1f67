SELECT hotel_name, city, country, hotel_score,
       count(*) AS total_bookings,
       sum(price)::BIGINT AS total_revenue,
       avg(date_diff('day', check_in_date, check_out_date)) AS avg_stay_days
FROM hotel_bookings
JOIN hotel USING (hotel_id)
GROUP BY ALL
ORDER BY total_revenue DESC NULLS LAST, hotel_name, city, country, hotel_score
LIMIT 10
