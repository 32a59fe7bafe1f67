WITH monthly AS (
    SELECT airline_id, date_trunc('month', departure_date) AS period,
           count(*) AS priced_bookings, avg(price) AS avg_price
    FROM flight_bookings
    WHERE airline_id IS NOT NULL AND departure_date IS NOT NULL AND price > 0
    GROUP BY ALL
)
SELECT this.airline_id, year(this.period)::INTEGER AS year, month(this.period)::INTEGER AS month,
       this.priced_bookings, this.avg_price,
       this.avg_price / last_month.avg_price AS month_ratio,
       this.avg_price / last_year.avg_price AS year_ratio
FROM monthly this
LEFT JOIN monthly last_month
       ON last_month.airline_id = this.airline_id AND last_month.period = this.period - INTERVAL 1 MONTH
LEFT JOIN monthly last_year
       ON last_year.airline_id = this.airline_id AND last_year.period = this.period - INTERVAL 1 YEAR
