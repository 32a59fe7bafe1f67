WITH usual AS (
    SELECT airport_src, airport_dst, travel_class,
           quantile_cont(price::DOUBLE, 0.25) AS lower_quartile,
           quantile_cont(price::DOUBLE, 0.75) AS upper_quartile
    FROM flight_bookings
    GROUP BY ALL
    HAVING count(price) >= 10
)
SELECT trip_id, flight_number, seat_number, airport_src, airport_dst, travel_class, price,
       lower_quartile, upper_quartile
FROM flight_bookings
JOIN usual USING (airport_src, airport_dst, travel_class)
WHERE price < lower_quartile - 3 * (upper_quartile - lower_quartile)
   OR price > upper_quartile + 3 * (upper_quartile - lower_quartile)
