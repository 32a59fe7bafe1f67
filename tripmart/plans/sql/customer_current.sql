SELECT * EXCLUDE (expiry_date, is_current)
FROM $dim_customer
QUALIFY effective_date = max(effective_date) OVER (PARTITION BY customer_id)
