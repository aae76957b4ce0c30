-- The current source rows that the warehouse lacks or holds differently.
-- uses: current_customers, stored_customers, current_orders, stored_orders, current_products
-- uses: stored_products
WITH compared(table_name, row_key, is_missing, differences) AS (
    SELECT 'customers', customernumber::VARCHAR, b.load_no IS NULL,
        nullif(concat_ws(',',
            if(a.customername IS DISTINCT FROM b.customername, 'customername', NULL),
            if(a.contactlastname IS DISTINCT FROM b.contactlastname, 'contactlastname', NULL),
            if(a.contactfirstname IS DISTINCT FROM b.contactfirstname, 'contactfirstname', NULL),
            if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL),
            if(a.addressline1 IS DISTINCT FROM b.addressline1, 'addressline1', NULL),
            if(a.addressline2 IS DISTINCT FROM b.addressline2, 'addressline2', NULL),
            if(a.city IS DISTINCT FROM b.city, 'city', NULL),
            if(a.state IS DISTINCT FROM b.state, 'state', NULL),
            if(a.postalcode IS DISTINCT FROM b.postalcode, 'postalcode', NULL),
            if(a.country IS DISTINCT FROM b.country, 'country', NULL),
            if(a.salesrepemployeenumber IS DISTINCT FROM b.salesrepemployeenumber,
               'salesrepemployeenumber', NULL),
            if(a.creditlimit IS DISTINCT FROM b.creditlimit, 'creditlimit', NULL)
        ), '')
    FROM current_customers AS a LEFT JOIN stored_customers AS b USING (customernumber)
    UNION ALL
    SELECT 'orders', ordernumber::VARCHAR, b.load_no IS NULL,
        nullif(concat_ws(',',
            if(a.orderdate IS DISTINCT FROM b.orderdate, 'orderdate', NULL),
            if(a.requireddate IS DISTINCT FROM b.requireddate, 'requireddate', NULL),
            if(a.shippeddate IS DISTINCT FROM b.shippeddate, 'shippeddate', NULL),
            if(a.status IS DISTINCT FROM b.status, 'status', NULL),
            if(a.customernumber IS DISTINCT FROM b.customernumber, 'customernumber', NULL),
            if(a.cancelleddate IS DISTINCT FROM b.cancelleddate, 'cancelleddate', NULL)
        ), '')
    FROM current_orders AS a LEFT JOIN stored_orders AS b USING (ordernumber)
    UNION ALL
    SELECT 'products', productcode::VARCHAR, b.load_no IS NULL,
        nullif(concat_ws(',',
            if(a.productname IS DISTINCT FROM b.productname, 'productname', NULL),
            if(a.productscale IS DISTINCT FROM b.productscale, 'productscale', NULL),
            if(a.productvendor IS DISTINCT FROM b.productvendor, 'productvendor', NULL),
            if(a.quantityinstock IS DISTINCT FROM b.quantityinstock, 'quantityinstock', NULL),
            if(a.buyprice IS DISTINCT FROM b.buyprice, 'buyprice', NULL),
            if(a.msrp IS DISTINCT FROM b.msrp, 'msrp', NULL),
            if(a.productline IS DISTINCT FROM b.productline, 'productline', NULL)
        ), '')
    FROM current_products AS a LEFT JOIN stored_products AS b USING (productcode)
)
SELECT table_name, row_key, if(is_missing, 'missing', 'stale') AS finding,
       if(is_missing, NULL, differences) AS stale_columns
FROM compared
WHERE is_missing OR differences IS NOT NULL
