-- Each product line as its last load left it.
-- uses: staged_productlines
SELECT *, load_no > first_load AS updated
FROM (
    SELECT staged.* REPLACE (
        first(create_timestamp) OVER loads AS create_timestamp
    ),
        min(staged.load_no) OVER loads AS first_load
    FROM staged_productlines AS staged
    WINDOW loads AS (PARTITION BY staged.productline ORDER BY staged.load_no)
    QUALIFY lead(staged.load_no) OVER loads IS NULL
)
