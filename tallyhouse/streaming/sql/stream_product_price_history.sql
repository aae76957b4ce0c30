-- A row from each day on which a list price changed, to or from null too.
-- uses: ranked_products
WITH days AS (
    SELECT *, update_timestamp::DATE AS day
    FROM ranked_products
    QUALIFY staleness = min(staleness) OVER (PARTITION BY productcode, day)
), starts AS (
    SELECT *
    FROM days
    QUALIFY [msrp] IS DISTINCT FROM lag([msrp]) OVER (PARTITION BY productcode ORDER BY day)
)
SELECT productcode, day AS effective_from_date,
       lead(day) OVER (PARTITION BY productcode ORDER BY day) - 1 AS effective_to_date,
       msrp, (effective_to_date IS NULL)::INTEGER AS dw_active_record_ind
FROM starts
