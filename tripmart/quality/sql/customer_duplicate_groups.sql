WITH RECURSIVE accounts AS (
    SELECT customer_id,
           if(customer_phone_number > 0, customer_phone_number, NULL) AS phone,
           nullif(lower(trim(customer_first_name, ' ')), '') AS first_name,
           nullif(lower(trim(customer_family_name, ' ')), '') AS family_name,
           customer_birth_date AS born
    FROM customers
), links AS (
    SELECT a.customer_id AS one, b.customer_id AS other FROM accounts a JOIN accounts b USING (phone)
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (first_name, family_name, born)
), reachable (customer_id, other) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, links.other FROM reachable JOIN links ON links.one = reachable.other
)
SELECT customer_id, min(other) AS person_id, count(*) AS group_size
FROM reachable
GROUP BY customer_id
