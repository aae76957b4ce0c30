-- The version of each of the products that a load takes.
-- uses: ranked_products, first_loads
SELECT * EXCLUDE (staleness, stamps_from, stamps_before)
FROM ranked_products
JOIN first_loads ON update_timestamp >= stamps_from AND update_timestamp < stamps_before
QUALIFY staleness = min(staleness) OVER (PARTITION BY productcode, load_no)
