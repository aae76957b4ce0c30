-- The newest version of each of the orders.
-- uses: ranked_orders
SELECT * EXCLUDE (staleness) FROM ranked_orders WHERE staleness = 1
