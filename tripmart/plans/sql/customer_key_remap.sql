WITH versions AS $dim_customer
SELECT customer_id,
       rank() OVER (ORDER BY customer_id) AS old_key,
       (SELECT min(customer_key) FROM versions v WHERE v.customer_id = c.customer_id) AS new_key,
       (SELECT max(customer_key) FROM versions v WHERE v.customer_id = c.customer_id) AS current_key
FROM customers c
