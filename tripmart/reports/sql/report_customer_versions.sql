SELECT * EXCLUDE (customer_gender, customer_birth_date, customer_phone_number)
FROM $dim_customer
WHERE customer_key <= 10
ORDER BY customer_key
