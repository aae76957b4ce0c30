-- Each employee as left by the last load that knew the office.
-- uses: staged_employees, stored_offices
SELECT *, load_no > first_load AS updated
FROM (
    SELECT staged.* REPLACE (
        first(create_timestamp) OVER loads AS create_timestamp
    ),
        first(reportsto) OVER loads AS first_reportsto, min(staged.load_no) OVER loads AS first_load
    FROM staged_employees AS staged
    SEMI JOIN stored_offices AS offices
        ON offices.officecode = staged.officecode AND offices.first_load <= staged.load_no
    WINDOW loads AS (PARTITION BY staged.employeenumber ORDER BY staged.load_no)
    QUALIFY lead(staged.load_no) OVER loads IS NULL
)
