-- The size of each warehouse table, and how much of it the scheduled batch wrote. It writes
-- every month with a day from the batch date on, whichever batch appended that day.
-- uses: src_employees, src_customers, src_orders, src_products
-- uses: stored_offices, stored_employees, stored_customers, stored_payments, stored_orders
-- uses: stored_productlines, stored_products, stored_orderdetails, load_customer_history
-- uses: load_product_history, customer_days, product_days, first_loads, scheduled_batch
WITH customer_rows AS (
    SELECT load_no = 2 AS is_second,
           summary_date >= (SELECT batch_day FROM scheduled_batch) AS is_due,
           (date_trunc('month', summary_date), customernumber) AS month
    FROM customer_days
    JOIN first_loads ON vantage = ['eve', 'warehouse'][load_no] AND summary_date >= etl_batch_date
), product_rows AS (
    SELECT load_no = 2 AS is_second,
           summary_date >= (SELECT batch_day FROM scheduled_batch) AS is_due,
           (date_trunc('month', summary_date), productcode) AS month
    FROM product_days
    JOIN first_loads ON vantage = ['eve', 'warehouse'][load_no] AND summary_date >= etl_batch_date
)
SELECT * FROM (
    SELECT 'offices', count(*), count(*) FILTER (load_no = 2) FROM stored_offices
    UNION ALL
    SELECT 'employees', count(*), count(*) FILTER (load_no = 2) FROM stored_employees
    UNION ALL
    SELECT 'customers', count(*), count(*) FILTER (load_no = 2) FROM stored_customers
    UNION ALL
    SELECT 'payments', count(*), count(*) FILTER (load_no = 2) FROM stored_payments
    UNION ALL
    SELECT 'orders', count(*), count(*) FILTER (load_no = 2) FROM stored_orders
    UNION ALL
    SELECT 'productlines', count(*), count(*) FILTER (load_no = 2) FROM stored_productlines
    UNION ALL
    SELECT 'products', count(*), count(*) FILTER (load_no = 2) FROM stored_products
    UNION ALL
    SELECT 'orderdetails', count(*), count(*) FILTER (load_no = 2) FROM stored_orderdetails
    UNION ALL
    SELECT 'customer_history', count(*),
           count(*) FILTER (create_etl_batch_no <> 0 OR update_etl_batch_no <> 0)
    FROM load_customer_history
    UNION ALL
    SELECT 'product_history', count(*),
           count(*) FILTER (create_etl_batch_no <> 0 OR update_etl_batch_no <> 0)
    FROM load_product_history
    UNION ALL
    SELECT 'daily_customer_summary', count(*), count(*) FILTER (is_second) FROM customer_rows
    UNION ALL
    SELECT 'monthly_customer_summary', count(DISTINCT month),
           count(DISTINCT month) FILTER (is_due)
    FROM customer_rows
    UNION ALL
    SELECT 'daily_product_summary', count(*), count(*) FILTER (is_second) FROM product_rows
    UNION ALL
    SELECT 'monthly_product_summary', count(DISTINCT month),
           count(DISTINCT month) FILTER (is_due)
    FROM product_rows
) AS counts(table_name, row_count, batch_rows)
