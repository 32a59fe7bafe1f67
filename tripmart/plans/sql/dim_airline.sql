SELECT rank() OVER (ORDER BY airline_id) AS airline_key, *
FROM airlines
