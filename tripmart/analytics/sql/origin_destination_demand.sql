WITH usable AS MATERIALIZED (
    SELECT *, regexp_extract_all(flight_duration, '[0-9]+') AS parts
    FROM flight_bookings
    WHERE airport_src IS NOT NULL AND airport_dst IS NOT NULL AND departure_date IS NOT NULL
      AND regexp_full_match(departure_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
      AND regexp_full_match(flight_duration, '[0-9]{1,2}h [0-9]{2}m|[0-9]{1,2}:[0-9]{2}')
), legs AS (
    SELECT trip_id, departure_date + departure_time::TIME AS departs, flight_number,
           airport_src, airport_dst,
           departs + to_minutes(parts[1]::INTEGER * 60 + parts[2]::INTEGER) AS arrives,
           count(*) AS seats, sum(price) AS revenue
    FROM usable
    GROUP BY ALL
), marked AS (
    SELECT *, row_number() OVER trip AS leg,
           airport_src = lag(airport_dst) OVER trip AND airport_dst <> lag(airport_src) OVER trip
           AND date_diff('second', lag(arrives) OVER trip, departs) BETWEEN 0 AND 86400 AS connects
    FROM legs
    WINDOW trip AS (PARTITION BY trip_id ORDER BY departs, flight_number, airport_src, airport_dst, arrives)
), journeys AS (
    SELECT arg_min(airport_src, leg) AS origin_airport_id,
           arg_max(airport_dst, leg) AS destination_airport_id,
           count(*) AS legs, arg_min(seats, leg) AS seats, sum(revenue) AS revenue,
           date_diff('second', min(departs), max(arrives)) / 60 AS minutes
    FROM (
        SELECT *, count_if(connects IS NOT TRUE) OVER (PARTITION BY trip_id ORDER BY leg) AS journey
        FROM marked
    )
    GROUP BY trip_id, journey
)
SELECT origin_airport_id, destination_airport_id, count(*) AS journeys,
       count(*) FILTER (legs = 1) AS nonstop_journeys, sum(seats)::BIGINT AS travellers,
       sum(revenue)::BIGINT AS total_revenue, avg(minutes) AS avg_journey_minutes
FROM journeys
GROUP BY ALL
