-- The staged rows whose parent had not been loaded by their load.
-- uses: staged_employees, staged_products, staged_payments, staged_orders, staged_orderdetails
-- uses: stored_offices, stored_productlines, stored_customers, stored_orders, stored_products
SELECT 'employees' AS table_name, etl_batch_no, employeenumber::VARCHAR AS row_key,
       'office' AS missing_parent
FROM staged_employees AS staged
ANTI JOIN stored_offices AS parent
    ON parent.officecode = staged.officecode AND parent.first_load <= staged.load_no
UNION ALL
SELECT 'products', etl_batch_no, productcode, 'productline'
FROM staged_products AS staged
ANTI JOIN stored_productlines AS parent
    ON parent.productline = staged.productline AND parent.first_load <= staged.load_no
UNION ALL
SELECT 'payments', etl_batch_no, checknumber, 'customer'
FROM staged_payments AS staged
ANTI JOIN stored_customers AS parent
    ON parent.customernumber = staged.customernumber AND parent.first_load <= staged.load_no
UNION ALL
SELECT 'orders', etl_batch_no, ordernumber::VARCHAR, 'customer'
FROM staged_orders AS staged
ANTI JOIN stored_customers AS parent
    ON parent.customernumber = staged.customernumber AND parent.first_load <= staged.load_no
ANTI JOIN stored_orders AS own
    ON own.ordernumber = staged.ordernumber AND own.first_load <= staged.load_no
UNION ALL
SELECT 'orderdetails', staged.etl_batch_no, ordernumber || '|' || productcode,
       if(heads.first_load <= staged.load_no, 'product', 'order')
FROM staged_orderdetails AS staged
LEFT JOIN stored_orders AS heads USING (ordernumber)
LEFT JOIN stored_products AS goods USING (productcode)
WHERE (heads.first_load <= staged.load_no AND goods.first_load <= staged.load_no) IS NOT TRUE
