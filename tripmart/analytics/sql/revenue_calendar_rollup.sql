WITH dated AS (
    SELECT unnest([booking_type, 'all']) AS booking_type, price,
           year(full_date)::INTEGER AS year,
           quarter(full_date)::INTEGER AS quarter,
           month(full_date)::INTEGER AS month
    FROM $all_bookings
    WHERE full_date IS NOT NULL
)
SELECT booking_type,
       CASE grouping(year, quarter, month)
            WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total' END AS period_level,
       year, quarter, month,
       count(*) AS total_bookings, sum(price)::BIGINT AS total_revenue, avg(price) AS avg_price
FROM dated
GROUP BY booking_type, ROLLUP (year, quarter, month)
