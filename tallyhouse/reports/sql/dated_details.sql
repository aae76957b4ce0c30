-- The current details of orders with a date.
-- uses: current_orders, current_orderdetails
SELECT ordernumber, productcode, customernumber, orderdate, quantityordered,
       date_trunc('month', orderdate)::DATE AS order_month,
       coalesce(quantityordered * priceeach, 0) AS worth
FROM current_orderdetails
JOIN current_orders USING (ordernumber)
WHERE orderdate IS NOT NULL
