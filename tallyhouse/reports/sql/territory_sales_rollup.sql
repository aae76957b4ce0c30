-- Orders per year at each level of the sales organisation.
-- uses: valued_orders, current_customers, current_employees, current_offices
SELECT year(orderdate)::INTEGER AS order_year,
       (3 - grouping(territory) - grouping(sites.officecode) - grouping(employeenumber))::INTEGER
           AS rollup_level,
       territory, sites.officecode, employeenumber, count(*) AS order_count,
       count(DISTINCT customernumber) AS customer_count, sum(worth)::DECIMAL(18, 2) AS order_amount
FROM valued_orders
LEFT JOIN current_customers USING (customernumber)
LEFT JOIN current_employees AS staff ON employeenumber = salesrepemployeenumber
LEFT JOIN current_offices AS sites ON sites.officecode = staff.officecode
WHERE orderdate IS NOT NULL AND worth IS NOT NULL
GROUP BY order_year, ROLLUP (territory, sites.officecode, employeenumber)
