WITH places AS (
    SELECT airport_id, radians(latitude) AS lat, radians(longitude) AS lon
    FROM airports
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
), flown AS (
    SELECT airline_id, travel_class, price,
           2 * 6371 * asin(least(1, sqrt(
               sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
           ))) AS km
    FROM flight_bookings
    JOIN places a ON a.airport_id = airport_src
    JOIN places b ON b.airport_id = airport_dst
    WHERE price > 0 AND airport_src <> airport_dst
)
SELECT airline_id, travel_class, count(*) AS total_bookings, sum(price)::BIGINT AS total_revenue,
       sum(km) AS total_km, sum(price) / nullif(sum(km), 0) AS fare_per_km
FROM flown
GROUP BY ALL
