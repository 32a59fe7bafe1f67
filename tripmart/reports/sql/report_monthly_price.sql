SELECT year(departure_date)::INTEGER AS year,
       rpad(monthname(departure_date), 9, ' ') AS month_name,
       month(departure_date)::INTEGER AS month,
       avg(price) AS avg_ticket_price,
       count(*) AS total_bookings
FROM flight_bookings
WHERE departure_date IS NOT NULL
GROUP BY ALL
ORDER BY year, month
