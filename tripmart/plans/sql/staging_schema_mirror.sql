WITH cells (table_name, column_name, cell) AS (
    SELECT 'aircrafts', * FROM (SELECT COLUMNS(*)::VARCHAR FROM aircrafts)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airlines', * FROM (SELECT COLUMNS(*)::VARCHAR FROM airlines)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'airports', * FROM (SELECT COLUMNS(*)::VARCHAR FROM airports)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hotel', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hotel)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'flight_bookings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM flight_bookings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'hotel_bookings', * FROM (SELECT COLUMNS(*)::VARCHAR FROM hotel_bookings)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), measured AS (
    SELECT table_name, column_name, count(*) - count(cell) AS nulls, max(length(cell)) AS longest
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name,
       ordinal_position::INTEGER AS ordinal_position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END AS data_type,
       ordinal_position <= if(table_name = 'flight_bookings', 3, 1) AS is_required,
       coalesce(nulls, 0) AS null_count,
       if(data_type = 'VARCHAR', longest, NULL)::INTEGER AS max_length
FROM information_schema.columns
LEFT JOIN measured USING (table_name, column_name)
WHERE table_name IN ('aircrafts', 'airlines', 'airports', 'customers', 'hotel',
                     'flight_bookings', 'hotel_bookings')
