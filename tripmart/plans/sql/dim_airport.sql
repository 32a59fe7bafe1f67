SELECT rank() OVER (ORDER BY airport_id) AS airport_key, *
FROM airports
