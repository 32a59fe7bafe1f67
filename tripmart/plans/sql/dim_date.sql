SELECT strftime(full_date, '%Y%m%d')::INTEGER AS date_key,
       full_date,
       dayofweek(full_date)::INTEGER AS day_of_week,
       rpad(dayname(full_date), 9, ' ') AS day_name,
       day(full_date)::INTEGER AS day_of_month,
       weekofyear(full_date)::INTEGER AS week_of_year,
       month(full_date)::INTEGER AS month,
       rpad(monthname(full_date), 9, ' ') AS month_name,
       quarter(full_date)::INTEGER AS quarter,
       year(full_date)::INTEGER AS year,
       isodow(full_date) >= 6 AS is_weekend
FROM $calendar_days
