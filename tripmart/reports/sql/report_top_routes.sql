SELECT origin.city AS source_city, target.city AS destination_city,
       count(*) AS total_flights, avg(price) AS avg_price
FROM flight_bookings
JOIN airports origin ON origin.airport_id = airport_src
JOIN airports target ON target.airport_id = airport_dst
GROUP BY ALL
ORDER BY total_flights DESC, source_city, destination_city
LIMIT 10
