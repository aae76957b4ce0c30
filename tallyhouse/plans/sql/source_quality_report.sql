-- The flaws of each source table.
-- uses: current_offices, current_employees, current_customers, current_productlines
-- uses: current_products, current_orders
SELECT * FROM (
    SELECT 'offices', count(*), count(DISTINCT row(officecode)),
           count(*) - count(DISTINCT whole), count(*) - count(update_timestamp),
           (SELECT count(*) FROM (
               SELECT 1 FROM src_offices AS rival WHERE update_timestamp IS NOT NULL
               GROUP BY officecode, update_timestamp HAVING count(DISTINCT rival) > 1)),
           0
    FROM src_offices AS whole
    UNION ALL
    SELECT 'employees', count(*), count(DISTINCT row(employeenumber)),
           count(*) - count(DISTINCT whole), count(*) - count(update_timestamp),
           (SELECT count(*) FROM (
               SELECT 1 FROM src_employees AS rival WHERE update_timestamp IS NOT NULL
               GROUP BY employeenumber, update_timestamp HAVING count(DISTINCT rival) > 1)),
           count(*) FILTER (officecode IS NOT NULL
               AND officecode NOT IN (SELECT officecode FROM current_offices)
               OR reportsto IS NOT NULL
               AND reportsto NOT IN (SELECT employeenumber FROM current_employees))
    FROM src_employees AS whole
    UNION ALL
    SELECT 'customers', count(*), count(DISTINCT row(customernumber)),
           count(*) - count(DISTINCT whole), count(*) - count(update_timestamp),
           (SELECT count(*) FROM (
               SELECT 1 FROM src_customers AS rival WHERE update_timestamp IS NOT NULL
               GROUP BY customernumber, update_timestamp HAVING count(DISTINCT rival) > 1)),
           count(*) FILTER (salesrepemployeenumber IS NOT NULL
               AND salesrepemployeenumber NOT IN (SELECT employeenumber FROM current_employees))
    FROM src_customers AS whole
    UNION ALL
    SELECT 'payments', count(*), count(DISTINCT row(customernumber, checknumber)),
           count(*) - count(DISTINCT whole), count(*) - count(update_timestamp),
           (SELECT count(*) FROM (
               SELECT 1 FROM src_payments AS rival WHERE update_timestamp IS NOT NULL
               GROUP BY customernumber, checknumber, update_timestamp
               HAVING count(DISTINCT rival) > 1)),
           count(*) FILTER (customernumber IS NOT NULL
               AND customernumber NOT IN (SELECT customernumber FROM current_customers))
    FROM src_payments AS whole
    UNION ALL
    SELECT 'orders', count(*), count(DISTINCT row(ordernumber)),
           count(*) - count(DISTINCT whole), count(*) - count(update_timestamp),
           (SELECT count(*) FROM (
               SELECT 1 FROM src_orders AS rival WHERE update_timestamp IS NOT NULL
               GROUP BY ordernumber, update_timestamp HAVING count(DISTINCT rival) > 1)),
           count(*) FILTER (customernumber IS NOT NULL
               AND customernumber NOT IN (SELECT customernumber FROM current_customers))
    FROM src_orders AS whole
    UNION ALL
    SELECT 'productlines', count(*), count(DISTINCT row(productline)),
           count(*) - count(DISTINCT whole), count(*) - count(update_timestamp),
           (SELECT count(*) FROM (
               SELECT 1 FROM src_productlines AS rival WHERE update_timestamp IS NOT NULL
               GROUP BY productline, update_timestamp HAVING count(DISTINCT rival) > 1)),
           0
    FROM src_productlines AS whole
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT row(productcode)),
           count(*) - count(DISTINCT whole), count(*) - count(update_timestamp),
           (SELECT count(*) FROM (
               SELECT 1 FROM src_products AS rival WHERE update_timestamp IS NOT NULL
               GROUP BY productcode, update_timestamp HAVING count(DISTINCT rival) > 1)),
           count(*) FILTER (productline IS NOT NULL
               AND productline NOT IN (SELECT productline FROM current_productlines))
    FROM src_products AS whole
    UNION ALL
    SELECT 'orderdetails', count(*), count(DISTINCT row(ordernumber, productcode)),
           count(*) - count(DISTINCT whole), count(*) - count(update_timestamp),
           (SELECT count(*) FROM (
               SELECT 1 FROM src_orderdetails AS rival WHERE update_timestamp IS NOT NULL
               GROUP BY ordernumber, productcode, update_timestamp
               HAVING count(DISTINCT rival) > 1)),
           count(*) FILTER (ordernumber IS NOT NULL
               AND ordernumber NOT IN (SELECT ordernumber FROM current_orders)
               OR productcode IS NOT NULL
               AND productcode NOT IN (SELECT productcode FROM current_products))
    FROM src_orderdetails AS whole
) AS flaws(table_name, row_count, key_count, repeated_rows, unstamped_rows, conflicts, orphan_rows)
