-- The stamped versions of offices, numbered per key from the newest. Nulls sort last.
SELECT *, row_number() OVER (
        PARTITION BY officecode
        ORDER BY update_timestamp DESC, city DESC, phone DESC, addressline1 DESC,
                 addressline2 DESC, state DESC, country DESC, postalcode DESC, territory DESC,
                 create_timestamp DESC
    ) AS staleness
FROM src_offices
WHERE update_timestamp IS NOT NULL
