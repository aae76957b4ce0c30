-- The least customer that reaches each one through shared phones, or names and postal codes.
-- uses: current_customers
WITH RECURSIVE cleaned AS (
    SELECT customernumber, regexp_replace(phone, '[^0-9]', '', 'g') AS digits,
           translate(trim(COLUMNS('customername|postalcode'), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
    FROM current_customers
), holdings AS (
    SELECT customernumber, [digits] AS token
    FROM cleaned WHERE len(digits) >= 7 AND trim(digits, '0') <> ''
    UNION ALL
    SELECT customernumber, [customername, postalcode]
    FROM cleaned WHERE customername <> '' AND postalcode <> ''
), ties AS (
    SELECT customernumber AS holder, min(customernumber) OVER (PARTITION BY token) AS first_holder
    FROM holdings
), links(one, other) AS (
    SELECT holder, first_holder FROM ties UNION SELECT first_holder, holder FROM ties
), reach(origin, customernumber) AS (
    -- A customer tied to a lesser one can't be the least of its group.
    SELECT customernumber, customernumber
    FROM cleaned
    ANTI JOIN ties ON holder = customernumber AND first_holder < holder
    UNION
    SELECT origin, other FROM reach JOIN links ON one = customernumber WHERE other > origin
), members AS (
    SELECT customernumber, min(origin) AS group_id FROM reach GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size FROM members
