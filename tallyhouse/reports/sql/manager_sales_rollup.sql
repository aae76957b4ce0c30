-- Each employee's own results and those of the whole team.
-- uses: employee_reporting_chain, current_customers, valued_orders
WITH own AS (
    SELECT salesrepemployeenumber AS employeenumber, count(DISTINCT customernumber) AS customers,
           sum(worth) AS amount
    FROM current_customers LEFT JOIN valued_orders USING (customernumber)
    GROUP BY ALL
)
SELECT manager_number AS employeenumber,
       coalesce(sum(customers) FILTER (distance = 0), 0)::BIGINT AS own_customers,
       coalesce(sum(amount) FILTER (distance = 0), 0)::DECIMAL(18, 2) AS own_amount,
       count(*) AS team_size, coalesce(sum(customers), 0)::BIGINT AS team_customers,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS team_amount
FROM employee_reporting_chain
LEFT JOIN own USING (employeenumber)
GROUP BY manager_number
