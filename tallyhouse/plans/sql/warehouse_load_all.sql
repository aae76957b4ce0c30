-- Each stored detail with all that it leads to.
-- uses: stored_orderdetails, stored_orders, stored_products, stored_employees, load_customers
-- uses: load_customer_history, load_product_history
SELECT ordernumber, productcode, orderdate, quantityordered, priceeach, productline, prices.msrp,
       customernumber, limits.creditlimit, employeenumber, officecode
FROM stored_orderdetails
JOIN stored_orders USING (ordernumber)
JOIN stored_products USING (productcode)
JOIN load_product_history AS prices USING (productcode)
JOIN load_customer_history AS limits USING (customernumber)
JOIN load_customers ON src_customernumber = customernumber
LEFT JOIN stored_employees ON employeenumber = sales_employee_number
WHERE prices.dw_active_record_ind = 1 AND limits.dw_active_record_ind = 1
