WITH nights AS (
    SELECT country, city,
           check_in_date + unnest(range(check_out_date - check_in_date))::INTEGER AS night_date,
           if(price > 0, price / (check_out_date - check_in_date), NULL) AS earned
    FROM hotel_bookings
    JOIN hotel USING (hotel_id)
    WHERE check_out_date > check_in_date
)
SELECT country, city, night_date, count(*) AS occupied_rooms, sum(earned) AS night_revenue
FROM nights
GROUP BY ALL
