-- Each order as its last load left it, from the first load that knew its customer on.
-- uses: staged_orders, stored_customers
SELECT *, load_no > first_load AS updated
FROM (
    SELECT staged.* REPLACE (
        first(orderdate) OVER loads AS orderdate,
        first(customernumber) OVER loads AS customernumber,
        first(create_timestamp) OVER loads AS create_timestamp
    ),
        min(staged.load_no) OVER loads AS first_load
    FROM staged_orders AS staged
    SEMI JOIN (
        SELECT ordernumber, offer.load_no
        FROM staged_orders AS offer
        JOIN stored_customers USING (customernumber)
        WHERE first_load <= offer.load_no
    ) AS inserts ON inserts.ordernumber = staged.ordernumber AND inserts.load_no <= staged.load_no
    WINDOW loads AS (PARTITION BY staged.ordernumber ORDER BY staged.load_no)
    QUALIFY lead(staged.load_no) OVER loads IS NULL
)
