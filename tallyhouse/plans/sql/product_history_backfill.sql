-- The list price history, replayed one closed batch after the other.
-- uses: ranked_products
WITH RECURSIVE days AS (
    SELECT *
    FROM ranked_products
    ASOF JOIN (
        SELECT DISTINCT etl_batch_date AS day FROM batch_control_log WHERE etl_batch_status = 'C'
    ) ON update_timestamp::DATE <= day
    QUALIFY staleness = min(staleness) OVER (PARTITION BY productcode, day)
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY productcode ORDER BY day) AS turn FROM days
), replay AS (
    SELECT productcode, turn, day AS opened, msrp FROM turns WHERE turn = 1
    UNION ALL
    SELECT turns.productcode, turns.turn,
           if(turns.msrp <> replay.msrp, day, opened),
           if(turns.msrp <> replay.msrp, turns.msrp, replay.msrp)
    FROM replay
    JOIN turns ON turns.productcode = replay.productcode AND turns.turn = replay.turn + 1
)
SELECT productcode, opened AS effective_from_date,
       lead(opened) OVER (PARTITION BY productcode ORDER BY opened) - 1 AS effective_to_date,
       msrp, (effective_to_date IS NULL)::INTEGER AS dw_active_record_ind
FROM (SELECT DISTINCT productcode, opened, msrp FROM replay)
