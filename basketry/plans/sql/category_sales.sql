-- Unit-price revenue and purchase count per category of clean purchases of current products.
WITH clean AS (SELECT DISTINCT * FROM raw_purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL),
prod AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST, stock_quantity ASC NULLS FIRST, seller_id ASC NULLS FIRST, description ASC NULLS FIRST, image ASC NULLS FIRST) AS rn FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL) WHERE rn = 1),
joined AS (SELECT c.*, p.product_name, p.category, p.price, p.stock_quantity FROM clean c JOIN prod p USING (product_id))
SELECT category,
       CAST(SUM(CAST(price_at_time AS DECIMAL(38,8))) AS DOUBLE) AS total_revenue,
       COUNT(*) AS total_sales
FROM joined GROUP BY category
