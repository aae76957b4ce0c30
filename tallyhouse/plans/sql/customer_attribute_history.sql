-- A row from each stamp at which a tracked attribute changed.
-- uses: ranked_customers
WITH states AS (
    SELECT *, (city, country, salesrepemployeenumber, creditlimit) AS tracked
    FROM ranked_customers
    QUALIFY staleness = min(staleness) OVER (PARTITION BY customernumber, update_timestamp)
), starts AS (
    SELECT *
    FROM states
    QUALIFY tracked IS DISTINCT FROM
        lag(tracked) OVER (PARTITION BY customernumber ORDER BY update_timestamp)
)
SELECT customernumber, (row_number() OVER timeline)::INTEGER AS version_no,
       update_timestamp AS valid_from, lead(update_timestamp) OVER timeline AS valid_to,
       city, country, salesrepemployeenumber, creditlimit, valid_to IS NULL AS is_current
FROM starts
WINDOW timeline AS (PARTITION BY customernumber ORDER BY update_timestamp)
