-- Unit-price revenue and purchase count per known seller over clean purchases.
WITH clean AS (SELECT DISTINCT * FROM raw_purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL)
SELECT s.seller_id, s.name, CAST(SUM(CAST(c.price_at_time AS DECIMAL(38,8))) AS DOUBLE) AS total_revenue, COUNT(*) AS total_sales
FROM clean c JOIN sellers s ON c.seller_id = s.seller_id GROUP BY s.seller_id, s.name
