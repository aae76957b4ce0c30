-- The newest version of each of the customers.
-- uses: ranked_customers
SELECT * EXCLUDE (staleness) FROM ranked_customers WHERE staleness = 1
