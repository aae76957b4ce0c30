-- The version of each of the customers that a load takes.
-- uses: ranked_customers, first_loads
SELECT * EXCLUDE (staleness, stamps_from, stamps_before)
FROM ranked_customers
JOIN first_loads ON update_timestamp >= stamps_from AND update_timestamp < stamps_before
QUALIFY staleness = min(staleness) OVER (PARTITION BY customernumber, load_no)
