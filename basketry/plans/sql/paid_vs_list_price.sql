-- Prices paid and the list prices in force at the time of purchase, per category and month.
WITH clean AS (SELECT DISTINCT * FROM raw_purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL),
versions AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, loaded_at ORDER BY product_name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST, stock_quantity ASC NULLS FIRST, seller_id ASC NULLS FIRST, description ASC NULLS FIRST, image ASC NULLS FIRST) AS rn FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL) WHERE rn = 1),
priced AS (SELECT v.category, c.purchased_at, c.price_at_time, v.price FROM clean c ASOF JOIN versions v ON c.product_id = v.product_id AND c.purchased_at >= v.loaded_at)
SELECT category, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, COUNT(*) AS purchases,
       CAST(SUM(CAST(price_at_time AS DECIMAL(38,8))) AS DOUBLE) AS paid, CAST(SUM(CAST(price AS DECIMAL(38,8))) AS DOUBLE) AS listed,
       COUNT(*) FILTER (WHERE price_at_time < price) AS below_list
FROM priced WHERE price_at_time > 0 AND price > 0 GROUP BY ALL
