WITH paid AS (
    SELECT airport_src, airport_dst, travel_class, price,
           year(departure_date)::INTEGER AS year, month(departure_date)::INTEGER AS month
    FROM flight_bookings
    WHERE price > 0 AND departure_date IS NOT NULL
      AND airport_src IS NOT NULL AND airport_dst IS NOT NULL AND travel_class IS NOT NULL
), base AS (
    SELECT airport_src, airport_dst, travel_class, avg(price) AS base_price
    FROM paid
    WHERE year = (SELECT min(year) FROM paid)
    GROUP BY ALL
)
SELECT year, month,
       count(*) AS priced_bookings,
       count(base_price) AS matched_bookings,
       100 * sum(price) FILTER (base_price IS NOT NULL) / sum(base_price) AS fare_index
FROM paid
LEFT JOIN base USING (airport_src, airport_dst, travel_class)
GROUP BY ALL
