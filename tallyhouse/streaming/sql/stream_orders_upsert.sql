-- The newest version and the first stamp of each order.
-- uses: ranked_orders
SELECT * EXCLUDE (staleness), min(update_timestamp) OVER (PARTITION BY ordernumber) AS first_update
FROM ranked_orders
QUALIFY staleness = 1
