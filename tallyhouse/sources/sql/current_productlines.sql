-- The newest version of each of the productlines.
-- uses: ranked_productlines
SELECT * EXCLUDE (staleness) FROM ranked_productlines WHERE staleness = 1
