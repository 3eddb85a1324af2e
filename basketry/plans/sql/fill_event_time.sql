-- Purchase events with the broker time standing in for a missing event time.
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
  FROM typed)
SELECT msg_offset, COALESCE(purchased_at, msg_ts) AS purchased_at, purchased_at IS NULL AS filled
FROM decoded WHERE kind = 'purchase'
