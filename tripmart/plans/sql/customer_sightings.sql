-- Each customer in each run, with their attributes and those of their sighting before.
WITH seen AS (
    SELECT *, TIMESTAMP '2026-01-01' AS seen_at FROM customers
    UNION
    SELECT * FROM customer_extracts WHERE extracted_at > TIMESTAMP '2026-01-01'
), profiled AS (
    SELECT *,
           struct_pack(customer_first_name, customer_family_name, customer_gender,
                       customer_birth_date, customer_country, customer_phone_number) AS profile
    FROM seen
)
SELECT *, lag(profile) OVER (PARTITION BY customer_id ORDER BY seen_at) AS earlier
FROM profiled
