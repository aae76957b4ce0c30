-- The newest version of each of the employees.
-- uses: ranked_employees
SELECT * EXCLUDE (staleness) FROM ranked_employees WHERE staleness = 1
