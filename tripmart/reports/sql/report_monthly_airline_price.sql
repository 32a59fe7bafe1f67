SELECT year(departure_date)::INTEGER AS year,
       month(departure_date)::INTEGER AS month,
       rpad(monthname(departure_date), 9, ' ') AS month_name,
       airline_name,
       avg(price) AS avg_ticket_price,
       count(*) AS total_bookings
FROM flight_bookings
JOIN airlines USING (airline_id)
WHERE departure_date IS NOT NULL
GROUP BY ALL
ORDER BY ALL
