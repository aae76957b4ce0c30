-- The details whose order, customer, product and line all exist, from each vantage.
-- uses: seen_customers, staged_orders, current_orders, stored_orders, staged_productlines
-- uses: current_productlines, stored_productlines, staged_products, current_products
-- uses: stored_products, staged_orderdetails, current_orderdetails, stored_orderdetails
WITH seen_orders AS (
    SELECT 'eve' AS vantage, * FROM staged_orders WHERE load_no = 1
    UNION ALL BY NAME SELECT 'now' AS vantage, * FROM current_orders
    UNION ALL BY NAME SELECT 'warehouse' AS vantage, * FROM stored_orders
), seen_productlines AS (
    SELECT 'eve' AS vantage, * FROM staged_productlines WHERE load_no = 1
    UNION ALL BY NAME SELECT 'now' AS vantage, * FROM current_productlines
    UNION ALL BY NAME SELECT 'warehouse' AS vantage, * FROM stored_productlines
), seen_products AS (
    SELECT 'eve' AS vantage, * FROM staged_products WHERE load_no = 1
    UNION ALL BY NAME SELECT 'now' AS vantage, * FROM current_products
    UNION ALL BY NAME SELECT 'warehouse' AS vantage, * FROM stored_products
), seen_orderdetails AS (
    SELECT 'eve' AS vantage, * FROM staged_orderdetails WHERE load_no = 1
    UNION ALL BY NAME SELECT 'now' AS vantage, * FROM current_orderdetails
    UNION ALL BY NAME SELECT 'warehouse' AS vantage, * FROM stored_orderdetails
)
SELECT vantage, ordernumber, customernumber, productcode, orderdate, cancelleddate, shippeddate,
       status, quantityordered AS units, units * priceeach AS charged, units * buyprice AS cost,
       units * msrp AS listed
FROM seen_orderdetails
JOIN seen_orders USING (vantage, ordernumber)
JOIN seen_customers USING (vantage, customernumber)
JOIN seen_products USING (vantage, productcode)
JOIN seen_productlines USING (vantage, productline)
