-- Newest complete load of each product.
WITH prod AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST, stock_quantity ASC NULLS FIRST, seller_id ASC NULLS FIRST, description ASC NULLS FIRST, image ASC NULLS FIRST) AS rn FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL) WHERE rn = 1)
SELECT product_id, product_name, category, price, stock_quantity FROM prod
