-- Count, items, weighted revenue and mean unit price per UTC date, over every landed row.
SELECT CAST(timezone('UTC', purchased_at) AS DATE) AS purchase_date,
       COUNT(*) AS total_purchases, CAST(SUM(quantity) AS BIGINT) AS total_items,
       CAST(SUM(CAST(price_at_time AS DECIMAL(38,8)) * quantity) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(price_at_time AS DECIMAL(38,8))) / COUNT(price_at_time) AS DOUBLE) AS avg_price
FROM raw_purchases GROUP BY 1
