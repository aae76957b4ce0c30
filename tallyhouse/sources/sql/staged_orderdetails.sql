-- The version of each of the orderdetails that a load takes.
-- uses: ranked_orderdetails, first_loads
SELECT * EXCLUDE (staleness, stamps_from, stamps_before)
FROM ranked_orderdetails
JOIN first_loads ON update_timestamp >= stamps_from AND update_timestamp < stamps_before
QUALIFY staleness = min(staleness) OVER (PARTITION BY ordernumber, productcode, load_no)
