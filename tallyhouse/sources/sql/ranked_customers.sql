-- The stamped versions of customers, numbered per key from the newest. Nulls sort last.
SELECT *, row_number() OVER (
        PARTITION BY customernumber
        ORDER BY update_timestamp DESC, customername DESC, contactlastname DESC,
                 contactfirstname DESC, phone DESC, addressline1 DESC, addressline2 DESC,
                 city DESC, state DESC, postalcode DESC, country DESC,
                 salesrepemployeenumber DESC, creditlimit DESC, create_timestamp DESC
    ) AS staleness
FROM src_customers
WHERE update_timestamp IS NOT NULL
