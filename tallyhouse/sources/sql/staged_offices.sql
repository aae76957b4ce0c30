-- The version of each of the offices that a load takes.
-- uses: ranked_offices, first_loads
SELECT * EXCLUDE (staleness, stamps_from, stamps_before)
FROM ranked_offices
JOIN first_loads ON update_timestamp >= stamps_from AND update_timestamp < stamps_before
QUALIFY staleness = min(staleness) OVER (PARTITION BY officecode, load_no)
