-- How the orders of each month and office fared.
-- uses: current_orders, current_customers, current_employees
SELECT date_trunc('month', orderdate)::DATE AS order_month, officecode, count(*) AS order_count,
       count(cancelleddate) AS cancelled_count,
       count(shippeddate) FILTER (status = 'Shipped') AS shipped_count,
       count(*) FILTER (status = 'Shipped' AND shippeddate > requireddate) AS late_count,
       avg(shippeddate - orderdate) FILTER (status = 'Shipped') AS mean_days,
       median((shippeddate - orderdate)::DOUBLE) FILTER (status = 'Shipped') AS median_days
FROM current_orders
LEFT JOIN current_customers USING (customernumber)
LEFT JOIN current_employees ON employeenumber = salesrepemployeenumber
WHERE orderdate IS NOT NULL
GROUP BY ALL
