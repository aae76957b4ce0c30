-- Each product as left by the last load that knew its line.
-- uses: staged_products, stored_productlines
SELECT *, load_no > first_load AS updated
FROM (
    SELECT staged.* REPLACE (
        first(create_timestamp) OVER loads AS create_timestamp
    ),
        min(staged.load_no) OVER loads AS first_load
    FROM staged_products AS staged
    SEMI JOIN stored_productlines AS productlines
        ON productlines.productline = staged.productline
        AND productlines.first_load <= staged.load_no
    WINDOW loads AS (PARTITION BY staged.productcode ORDER BY staged.load_no)
    QUALIFY lead(staged.load_no) OVER loads IS NULL
)
