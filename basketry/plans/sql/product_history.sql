-- Spans of time in which a product kept its name, category and list price.
WITH loads AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY product_id, loaded_at ORDER BY product_name ASC NULLS FIRST, category ASC NULLS FIRST, price ASC NULLS FIRST, stock_quantity ASC NULLS FIRST, seller_id ASC NULLS FIRST, description ASC NULLS FIRST, image ASC NULLS FIRST) AS rn FROM product_snapshots WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL AND loaded_at IS NOT NULL) WHERE rn = 1),
before AS (SELECT *, lag(product_name) OVER w AS n, lag(category) OVER w AS c, lag(price) OVER w AS p, row_number() OVER w AS i FROM loads WINDOW w AS (PARTITION BY product_id ORDER BY loaded_at)),
starts AS (SELECT *, i = 1 OR product_name IS DISTINCT FROM n OR category IS DISTINCT FROM c OR price IS DISTINCT FROM p AS fresh FROM before),
last_load AS (SELECT product_id, max(i) AS total FROM starts GROUP BY product_id)
SELECT product_id, loaded_at AS valid_from, lead(loaded_at) OVER v AS valid_to, product_name, category, price,
       coalesce(lead(i) OVER v, total + 1) - i AS loads
FROM starts JOIN last_load USING (product_id) WHERE fresh WINDOW v AS (PARTITION BY product_id ORDER BY loaded_at)
