-- Distinct landed purchases with customer, product and time, with their UTC date.
WITH clean AS (SELECT DISTINCT * FROM raw_purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL)
SELECT purchase_id, customer_id, product_id, seller_id, quantity, price_at_time, purchased_at,
       CAST(timezone('UTC', purchased_at) AS DATE) AS purchase_date
FROM clean
