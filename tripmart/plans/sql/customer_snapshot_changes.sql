SELECT customer_id,
       seen_at AS extracted_at,
       if(earlier IS NULL, 'new', 'changed') AS change_kind,
       if(earlier IS NULL, NULL, concat_ws(',',
           if(customer_first_name IS DISTINCT FROM earlier.customer_first_name, 'customer_first_name', NULL),
           if(customer_family_name IS DISTINCT FROM earlier.customer_family_name, 'customer_family_name', NULL),
           if(customer_gender IS DISTINCT FROM earlier.customer_gender, 'customer_gender', NULL),
           if(customer_birth_date IS DISTINCT FROM earlier.customer_birth_date, 'customer_birth_date', NULL),
           if(customer_country IS DISTINCT FROM earlier.customer_country, 'customer_country', NULL),
           if(customer_phone_number IS DISTINCT FROM earlier.customer_phone_number, 'customer_phone_number', NULL)
       )) AS changed_columns
FROM $customer_sightings
WHERE seen_at > TIMESTAMP '2026-01-01' AND profile IS DISTINCT FROM earlier
