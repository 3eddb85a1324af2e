-- Missing products, customers and sellers referenced by purchases and products.
SELECT 'purchase' AS source, 'product_id' AS ref_column, product_id AS ref_value, COUNT(*) AS n_rows
FROM raw_purchases WHERE product_id IS NOT NULL
  AND product_id NOT IN (SELECT product_id FROM product_snapshots WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'purchase', 'customer_id', CAST(customer_id AS VARCHAR), COUNT(*)
FROM raw_purchases WHERE customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM customer_exports WHERE customer_id IS NOT NULL)
GROUP BY customer_id
UNION ALL
SELECT 'purchase', 'seller_id', CAST(seller_id AS VARCHAR), COUNT(*)
FROM raw_purchases WHERE seller_id IS NOT NULL
  AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
GROUP BY seller_id
UNION ALL
SELECT 'product', 'seller_id', CAST(seller_id AS VARCHAR), COUNT(*)
FROM product_snapshots WHERE seller_id IS NOT NULL
  AND seller_id NOT IN (SELECT seller_id FROM sellers WHERE seller_id IS NOT NULL)
GROUP BY seller_id
