SELECT *,
       TIMESTAMP '2026-01-01' AS updated_at,
       TIMESTAMP '2026-01-01' AS valid_from,
       NULL::TIMESTAMP AS valid_to
FROM customers
