-- Sales per category and month with and without cancelled purchases.
WITH clean AS (SELECT DISTINCT * FROM raw_purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL),
prod AS (SELECT * FROM (SELECT product_id, category, row_number() OVER (PARTITION BY product_id ORDER BY loaded_at DESC, product_name ASC NULLS FIRST, category ASC NULLS FIRST) AS rn FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL) WHERE rn = 1),
rows AS (SELECT category, purchased_at, CAST(price_at_time AS DECIMAL(28,8)) * quantity AS revenue,
                coalesce(purchase_id IN (SELECT target_id FROM change_requests WHERE entity = 'purchase' AND action = 'delete' AND target_id IS NOT NULL), false) AS gone
         FROM clean JOIN prod USING (product_id))
SELECT category, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS month, COUNT(*) AS purchases, COUNT(*) FILTER (WHERE gone) AS cancelled,
       coalesce(CAST(SUM(revenue) AS DOUBLE), 0) AS gross_revenue, coalesce(CAST(SUM(revenue) FILTER (WHERE NOT gone) AS DOUBLE), 0) AS net_revenue
FROM rows GROUP BY ALL
