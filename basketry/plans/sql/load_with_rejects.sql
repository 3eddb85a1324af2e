-- Landed purchases that break a target constraint, with the first rule broken.
SELECT * FROM (
  SELECT *, CASE
    WHEN customer_id IS NULL THEN 'null_customer_id'
    WHEN product_id IS NULL THEN 'null_product_id'
    WHEN purchased_at IS NULL THEN 'null_purchased_at'
    WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
    WHEN price_at_time IS NULL OR price_at_time < 0 THEN 'bad_price'
  END AS reason FROM raw_purchases) WHERE reason IS NOT NULL
