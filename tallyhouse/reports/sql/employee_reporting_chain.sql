-- The path up from each employee, walked one manager at a time.
-- uses: current_employees
WITH RECURSIVE walk AS (
    SELECT employeenumber, [employeenumber] AS path, reportsto FROM current_employees
    UNION ALL
    SELECT walk.employeenumber, list_append(path, boss.employeenumber), boss.reportsto
    FROM walk
    JOIN current_employees AS boss ON boss.employeenumber = walk.reportsto
    WHERE NOT list_contains(path, boss.employeenumber)
)
SELECT employeenumber, path[-1] AS manager_number, (len(path) - 1)::INTEGER AS distance,
       row_number() OVER from_the_end = 1 AS is_last,
       first(CASE WHEN reportsto IS NULL THEN 'top' WHEN list_contains(path, reportsto) THEN 'ring'
                  ELSE 'unknown' END) OVER from_the_end AS ending
FROM walk
WINDOW from_the_end AS (PARTITION BY employeenumber ORDER BY len(path) DESC)
