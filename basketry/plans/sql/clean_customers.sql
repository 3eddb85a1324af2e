-- One customer row per e-mail address, from the newest export.
SELECT customer_id, first_name, last_name, email, phone, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY email ORDER BY export_year DESC, export_month DESC,
         customer_id ASC NULLS FIRST, first_name ASC NULLS FIRST, last_name ASC NULLS FIRST,
         phone ASC NULLS FIRST, created_at ASC NULLS FIRST) AS rn
  FROM customer_exports) WHERE rn = 1
