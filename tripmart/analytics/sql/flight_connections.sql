WITH usable AS MATERIALIZED (
    SELECT *, regexp_extract_all(flight_duration, '[0-9]+') AS parts
    FROM flight_bookings
    WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL AND departure_date IS NOT NULL
      AND regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(flight_duration, '[0-9]{1,2}h [0-9]{2}m|[0-9]{1,2}:[0-9]{2}')
), legs AS (
    SELECT DISTINCT trip_id, departure_date + departure_time::TIME AS departs, flight_number,
           airport_src, airport_dst, parts[1]::INTEGER * 60 + parts[2]::INTEGER AS minutes
    FROM usable
), paired AS (
    SELECT *,
           lead(airport_src) OVER trip AS next_src,
           lead(airport_dst) OVER trip AS next_dst,
           date_diff('second', departs, lead(departs) OVER trip) / 60 - minutes AS wait
    FROM legs
    WINDOW trip AS (PARTITION BY trip_id ORDER BY departs, flight_number, airport_src, airport_dst, minutes)
)
SELECT airport_dst AS airport_id, count(*) AS connections, avg(wait) AS avg_layover_minutes
FROM paired
WHERE next_src = airport_dst AND next_dst <> airport_src AND wait BETWEEN 0 AND 1440
GROUP BY ALL
