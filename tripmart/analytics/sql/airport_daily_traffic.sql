SELECT airport_id, departure_date AS full_date, city,
       count(*) FILTER (airport_id = airport_src) AS departing_seats,
       count(*) FILTER (airport_id = airport_dst) AS arriving_seats,
       arriving_seats - departing_seats AS net_arrivals
FROM flight_bookings
JOIN airports ON airport_id IN (airport_src, airport_dst)
WHERE departure_date IS NOT NULL
GROUP BY airport_id, departure_date, city
