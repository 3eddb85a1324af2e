-- Active customers and purchases per month of first purchase and month of purchase.
WITH clean AS (SELECT DISTINCT * FROM raw_purchases WHERE customer_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL),
dated AS (SELECT customer_id, CAST(date_trunc('month', timezone('UTC', purchased_at)) AS DATE) AS purchase_month FROM clean),
firsts AS (SELECT customer_id, MIN(purchase_month) AS cohort_month FROM dated GROUP BY customer_id),
sizes AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM firsts GROUP BY cohort_month)
SELECT cohort_month, purchase_month, cohort_size, COUNT(DISTINCT customer_id) AS active_customers, COUNT(*) AS purchases,
       COUNT(DISTINCT customer_id) / cohort_size AS retention
FROM dated JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, purchase_month, cohort_size
