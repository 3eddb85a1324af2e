-- Per measure, one more than the whole fifths of all customers with a strictly worse value.
WITH clean AS (SELECT DISTINCT * FROM raw_purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL),
prod AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST, stock_quantity ASC NULLS FIRST, seller_id ASC NULLS FIRST, description ASC NULLS FIRST, image ASC NULLS FIRST) AS rn FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL) WHERE rn = 1),
joined AS (SELECT c.*, p.product_name, p.category, p.price, p.stock_quantity FROM clean c JOIN prod p USING (product_id)),
rfm AS (SELECT customer_id, MAX(purchased_at) AS last_purchase, COUNT(*) AS frequency,
       CAST(SUM(CAST(price_at_time AS DECIMAL(38,8))) AS DOUBLE) AS monetary,
       CAST(DATE '2027-01-01' - CAST(timezone('UTC', MAX(purchased_at)) AS DATE) AS INTEGER) AS recency
FROM joined GROUP BY customer_id)
SELECT customer_id,
       CAST(1 + 5 * (RANK() OVER (ORDER BY recency DESC) - 1) // COUNT(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY frequency) - 1) // COUNT(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (RANK() OVER (ORDER BY round(monetary, 2) NULLS FIRST) - 1) // COUNT(*) OVER () AS INTEGER) AS monetary_score
FROM rfm
