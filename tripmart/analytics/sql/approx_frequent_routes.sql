SELECT airport_src, airport_dst, count(*) AS approx_bookings
FROM flight_bookings
WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL
GROUP BY airport_src, airport_dst
QUALIFY count(*) * 1000 >= sum(count(*)) OVER ()
