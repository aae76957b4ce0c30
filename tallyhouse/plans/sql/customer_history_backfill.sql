-- The credit limit history, replayed one day after the other.
-- uses: ranked_customers
WITH RECURSIVE days AS (
    SELECT *, update_timestamp::DATE AS day
    FROM ranked_customers
    QUALIFY staleness = min(staleness) OVER (PARTITION BY customernumber, day)
), turns AS (
    SELECT *, row_number() OVER (PARTITION BY customernumber ORDER BY day) AS turn FROM days
), replay AS (
    SELECT customernumber, turn, day AS opened, creditlimit FROM turns WHERE turn = 1
    UNION ALL
    SELECT turns.customernumber, turns.turn,
           if(turns.creditlimit <> replay.creditlimit, day, opened),
           if(turns.creditlimit <> replay.creditlimit, turns.creditlimit, replay.creditlimit)
    FROM replay
    JOIN turns ON turns.customernumber = replay.customernumber AND turns.turn = replay.turn + 1
)
SELECT customernumber, opened AS effective_from_date,
       lead(opened) OVER (PARTITION BY customernumber ORDER BY opened) - 1 AS effective_to_date,
       creditlimit, (effective_to_date IS NULL)::INTEGER AS dw_active_record_ind
FROM (SELECT DISTINCT customernumber, opened, creditlimit FROM replay)
