-- The stamped versions of orderdetails, numbered per key from the newest. Nulls sort last.
SELECT *, row_number() OVER (
        PARTITION BY ordernumber, productcode
        ORDER BY update_timestamp DESC, quantityordered DESC, priceeach DESC,
                 orderlinenumber DESC, create_timestamp DESC
    ) AS staleness
FROM src_orderdetails
WHERE update_timestamp IS NOT NULL
