WITH carried AS (
    SELECT airport_src, airport_dst, year(departure_date)::INTEGER AS year,
           airline_id, airline_name, count(*) AS total_bookings
    FROM flight_bookings
    JOIN airlines USING (airline_id)
    WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL AND departure_date IS NOT NULL
    GROUP BY ALL
)
SELECT airport_src, airport_dst, year,
       (rank() OVER (market ORDER BY total_bookings DESC, airline_id))::INTEGER AS market_rank,
       airline_id, airline_name, total_bookings,
       total_bookings / sum(total_bookings) OVER market AS share
FROM carried
WINDOW market AS (PARTITION BY airport_src, airport_dst, year)
QUALIFY market_rank <= 3
