-- Per category: window rows, summed window counts and amounts, by amount.
WITH msg AS (SELECT msg_offset, msg_ts, try(decode(value)) AS txt FROM purchase_messages),
j AS (SELECT msg_offset, msg_ts,
        CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt::JSON END AS v
      FROM msg),
typed AS (
  SELECT msg_offset, msg_ts,
    CASE WHEN v IS NULL THEN 'malformed'
         WHEN json_type(v, '$.deleted') = 'BOOLEAN' AND CAST(json_extract(v, '$.deleted') AS BOOLEAN) THEN 'delete'
         ELSE 'purchase' END AS kind,
    CASE WHEN json_type(v, '$.customer_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.customer_id') AS BIGINT) END AS customer_id,
    CASE WHEN json_type(v, '$.product_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN json_extract_string(v, '$.product_id') END AS product_id,
    CASE WHEN json_type(v, '$.seller_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.seller_id') AS BIGINT) END AS seller_id,
    CASE WHEN json_type(v, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(v, '$.quantity') AS INTEGER) END AS quantity,
    CASE WHEN json_type(v, '$.price_at_time') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(json_extract_string(v, '$.price_at_time') AS DOUBLE) END AS price_at_time,
    CASE WHEN json_type(v, '$.purchased_at') = 'VARCHAR' THEN TRY_CAST(json_extract_string(v, '$.purchased_at') AS TIMESTAMPTZ) END AS purchased_at
  FROM j),
decoded AS (
  SELECT msg_offset, msg_ts, kind,
    CASE WHEN kind = 'purchase' THEN customer_id END AS customer_id,
    CASE WHEN kind = 'purchase' THEN product_id END AS product_id,
    CASE WHEN kind = 'purchase' THEN seller_id END AS seller_id,
    CASE WHEN kind = 'purchase' THEN quantity END AS quantity,
    CASE WHEN kind = 'purchase' THEN price_at_time END AS price_at_time,
    CASE WHEN kind = 'purchase' THEN purchased_at END AS purchased_at
  FROM typed),
prod AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST, stock_quantity ASC NULLS FIRST, seller_id ASC NULLS FIRST, description ASC NULLS FIRST, image ASC NULLS FIRST) AS rn FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL) WHERE rn = 1),
events AS (
  SELECT d.msg_offset, d.customer_id, d.product_id, d.seller_id, d.quantity, d.price_at_time,
         COALESCE(d.purchased_at, d.msg_ts) AS t, COALESCE(p.category, 'Unknown') AS product_category
  FROM decoded d LEFT JOIN prod p USING (product_id) WHERE d.kind = 'purchase'),
windows AS (
  SELECT product_category, make_timestamp(start_us) AS window_start,
         make_timestamp(start_us + 3600000000) AS window_end, COUNT(*) AS cnt,
         CAST(SUM(CAST(price_at_time AS DECIMAL(38,8))) AS DOUBLE) AS total_amount,
         CAST(SUM(quantity) AS BIGINT) AS total_quantity
  FROM (SELECT e.*, CAST(floor(epoch_us(t) / 600000000) AS BIGINT) * 600000000 - k * 600000000 AS start_us
        FROM events e CROSS JOIN range(6) AS r(k))
  GROUP BY product_category, start_us)
SELECT product_category, COUNT(*) AS records, SUM(cnt) AS total_purchases,
       CAST(SUM(CAST(total_amount AS DECIMAL(38,8))) AS DOUBLE) AS total_amount
FROM windows GROUP BY product_category ORDER BY total_amount DESC NULLS LAST, product_category
