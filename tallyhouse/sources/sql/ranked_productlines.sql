-- The stamped versions of productlines, numbered per key from the newest. Nulls sort last.
SELECT *, row_number() OVER (
        PARTITION BY productline
        ORDER BY update_timestamp DESC, create_timestamp DESC
    ) AS staleness
FROM src_productlines
WHERE update_timestamp IS NOT NULL
