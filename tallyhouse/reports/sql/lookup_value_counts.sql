-- How many rows hold each value of the columns that the loads look parents up by, of how many.
WITH cells(table_name, column_name, key_value) AS (
    SELECT 'orderdetails', 'productcode', productcode FROM src_orderdetails
    UNION ALL
    SELECT 'orders', 'customernumber', customernumber::TEXT FROM src_orders
    UNION ALL
    SELECT 'payments', 'customernumber', customernumber::TEXT FROM src_payments
    UNION ALL
    SELECT 'customers', 'salesrepemployeenumber', salesrepemployeenumber::TEXT FROM src_customers
)
SELECT table_name, column_name, key_value, count(*) AS exact_rows,
       sum(count(*)) OVER (PARTITION BY table_name) AS total_rows
FROM cells
WHERE key_value IS NOT NULL
GROUP BY table_name, column_name, key_value
