SELECT airline_name, country, count(*) AS total_bookings, avg(price) AS avg_price
FROM flight_bookings
JOIN airlines USING (airline_id)
GROUP BY ALL
ORDER BY total_bookings DESC, airline_name, country
LIMIT 10
