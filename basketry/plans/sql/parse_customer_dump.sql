-- Customer records from the dump lines that hold the fixed INSERT statement.
WITH m AS (
  SELECT line_no, regexp_extract(line,
    'INSERT INTO customers \(customer_id, first_name, last_name, email, created_at\) VALUES \(([0-9]+), ''([^'']+)'', ''([^'']+)'', ''([^'']+)'', ''([^'']+)''\);',
    ['id', 'first', 'last', 'email', 'created']) AS g
  FROM customer_dump)
SELECT line_no, TRY_CAST(g.id AS BIGINT) AS customer_id, g.first AS first_name, g.last AS last_name,
       g.email AS email, TRY_STRPTIME(g.created, '%Y-%m-%d')::DATE AS created_at
FROM m WHERE g.id <> ''
