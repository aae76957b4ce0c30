-- The lines and distinct buyers of each product, per month and under a null month for all time.
-- uses: current_orders, current_orderdetails
SELECT productcode, date_trunc('month', orderdate)::DATE AS order_month, count(*) AS line_count,
       count(DISTINCT customernumber) AS buyers
FROM current_orderdetails
JOIN current_orders USING (ordernumber)
WHERE orderdate IS NOT NULL AND customernumber IS NOT NULL
GROUP BY productcode, ROLLUP (order_month)
