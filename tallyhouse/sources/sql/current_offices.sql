-- The newest version of each of the offices.
-- uses: ranked_offices
SELECT * EXCLUDE (staleness) FROM ranked_offices WHERE staleness = 1
