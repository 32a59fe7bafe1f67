SELECT rank() OVER (ORDER BY hotel_id) AS hotel_key, *
FROM hotel
