-- The newest version of each of the orderdetails.
-- uses: ranked_orderdetails
SELECT * EXCLUDE (staleness) FROM ranked_orderdetails WHERE staleness = 1
