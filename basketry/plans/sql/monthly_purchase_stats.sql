-- The daily measures per 'yyyy-MM' month.
SELECT strftime(timezone('UTC', purchased_at), '%Y-%m') AS purchase_month,
       COUNT(*) AS total_purchases, CAST(SUM(quantity) AS BIGINT) AS total_items,
       CAST(SUM(CAST(price_at_time AS DECIMAL(38,8)) * quantity) AS DOUBLE) AS total_revenue,
       CAST(SUM(CAST(price_at_time AS DECIMAL(38,8))) / COUNT(price_at_time) AS DOUBLE) AS avg_price
FROM raw_purchases GROUP BY 1
