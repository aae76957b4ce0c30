-- The version of each of the productlines that a load takes.
-- uses: ranked_productlines, first_loads
SELECT * EXCLUDE (staleness, stamps_from, stamps_before)
FROM ranked_productlines
JOIN first_loads ON update_timestamp >= stamps_from AND update_timestamp < stamps_before
QUALIFY staleness = min(staleness) OVER (PARTITION BY productline, load_no)
