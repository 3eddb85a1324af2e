-- Every landed purchase with its current product columns and UTC date parts.
WITH prod AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST, stock_quantity ASC NULLS FIRST, seller_id ASC NULLS FIRST, description ASC NULLS FIRST, image ASC NULLS FIRST) AS rn FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL) WHERE rn = 1)
SELECT r.purchase_id, r.customer_id, r.product_id, r.seller_id, r.quantity, r.price_at_time,
       r.purchased_at, r.purchase_date, p.product_name, p.category, p.price, p.stock_quantity,
       CAST(year(timezone('UTC', r.purchased_at)) AS INTEGER) AS year,
       CAST(month(timezone('UTC', r.purchased_at)) AS INTEGER) AS month,
       CAST(day(timezone('UTC', r.purchased_at)) AS INTEGER) AS day
FROM raw_purchases r LEFT JOIN prod p USING (product_id)
