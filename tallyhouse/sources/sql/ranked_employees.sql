-- The stamped versions of employees, numbered per key from the newest. Nulls sort last.
SELECT *, row_number() OVER (
        PARTITION BY employeenumber
        ORDER BY update_timestamp DESC, lastname DESC, firstname DESC, extension DESC, email DESC,
                 reportsto DESC, jobtitle DESC, officecode DESC, create_timestamp DESC
    ) AS staleness
FROM src_employees
WHERE update_timestamp IS NOT NULL
