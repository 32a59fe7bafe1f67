SELECT travel_class, count(*) AS total_bookings,
       avg(price) AS avg_price, min(price) AS min_price, max(price) AS max_price
FROM flight_bookings
GROUP BY ALL
ORDER BY total_bookings DESC, travel_class
