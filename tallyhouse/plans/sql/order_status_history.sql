-- Each order's spells in one status, from the versions at which the status changes.
-- uses: ranked_orders
WITH instants AS (
    SELECT * FROM ranked_orders
    QUALIFY staleness = min(staleness) OVER (PARTITION BY ordernumber, update_timestamp)
), changes AS (
    SELECT * FROM instants
    WINDOW timeline AS (PARTITION BY ordernumber ORDER BY update_timestamp)
    QUALIFY row_number() OVER timeline = 1 OR status IS DISTINCT FROM lag(status) OVER timeline
)
SELECT ordernumber, (row_number() OVER timeline)::INTEGER AS version_no,
       update_timestamp AS valid_from, lead(update_timestamp) OVER timeline AS valid_to, status,
       valid_to IS NULL AS is_current
FROM changes
WINDOW timeline AS (PARTITION BY ordernumber ORDER BY update_timestamp)
