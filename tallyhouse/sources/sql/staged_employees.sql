-- The version of each of the employees that a load takes.
-- uses: ranked_employees, first_loads
SELECT * EXCLUDE (staleness, stamps_from, stamps_before)
FROM ranked_employees
JOIN first_loads ON update_timestamp >= stamps_from AND update_timestamp < stamps_before
QUALIFY staleness = min(staleness) OVER (PARTITION BY employeenumber, load_no)
