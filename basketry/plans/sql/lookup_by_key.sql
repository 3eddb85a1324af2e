-- Requested customer keys with the matching current customer, if any.
WITH cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY export_year DESC,
         export_month DESC) AS rn FROM customer_exports) WHERE rn = 1),
keys AS (SELECT DISTINCT target_id AS key FROM change_requests
         WHERE entity = 'customer' AND target_id IS NOT NULL)
SELECT k.key, c.customer_id IS NOT NULL AS found, c.customer_id, c.first_name, c.last_name,
       c.email, c.phone, c.created_at
FROM keys k LEFT JOIN cur c ON CAST(c.customer_id AS VARCHAR) = k.key
