-- The version of each of the orders that a load takes.
-- uses: ranked_orders, first_loads
SELECT * EXCLUDE (staleness, stamps_from, stamps_before)
FROM ranked_orders
JOIN first_loads ON update_timestamp >= stamps_from AND update_timestamp < stamps_before
QUALIFY staleness = min(staleness) OVER (PARTITION BY ordernumber, load_no)
