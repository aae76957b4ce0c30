-- The newest version of each of the products.
-- uses: ranked_products
SELECT * EXCLUDE (staleness) FROM ranked_products WHERE staleness = 1
