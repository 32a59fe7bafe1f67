SELECT * EXCLUDE (seen_at, profile, earlier),
       seen_at AS updated_at,
       seen_at AS valid_from,
       lead(seen_at) OVER (PARTITION BY customer_id ORDER BY seen_at) AS valid_to
FROM $customer_sightings
WHERE profile IS DISTINCT FROM earlier
