-- The stamped versions of orders, numbered per key from the newest. Nulls sort last.
SELECT *, row_number() OVER (
        PARTITION BY ordernumber
        ORDER BY update_timestamp DESC, orderdate DESC, requireddate DESC, shippeddate DESC,
                 status DESC, customernumber DESC, create_timestamp DESC, cancelleddate DESC
    ) AS staleness
FROM src_orders
WHERE update_timestamp IS NOT NULL
