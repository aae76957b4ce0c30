-- What the landed files of each table hold.
-- uses: scheduled_batch, ingest_offices, ingest_employees, ingest_customers, ingest_payments
-- uses: ingest_orders, ingest_productlines, ingest_products, ingest_orderdetails
SELECT table_name, table_name || '/' || (SELECT batch_day FROM scheduled_batch) AS folder,
       row_count, first_update, last_update
FROM (
    SELECT 'offices', count(*), min(update_timestamp), max(update_timestamp)
    FROM ingest_offices
    UNION ALL
    SELECT 'employees', count(*), min(update_timestamp), max(update_timestamp)
    FROM ingest_employees
    UNION ALL
    SELECT 'customers', count(*), min(update_timestamp), max(update_timestamp)
    FROM ingest_customers
    UNION ALL
    SELECT 'payments', count(*), min(update_timestamp), max(update_timestamp)
    FROM ingest_payments
    UNION ALL
    SELECT 'orders', count(*), min(update_timestamp), max(update_timestamp)
    FROM ingest_orders
    UNION ALL
    SELECT 'productlines', count(*), min(update_timestamp), max(update_timestamp)
    FROM ingest_productlines
    UNION ALL
    SELECT 'products', count(*), min(update_timestamp), max(update_timestamp)
    FROM ingest_products
    UNION ALL
    SELECT 'orderdetails', count(*), min(update_timestamp), max(update_timestamp)
    FROM ingest_orderdetails
) AS landed(table_name, row_count, first_update, last_update)
