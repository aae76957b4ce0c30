-- Per table and day before the batch date, the versions that fell in no closed batch's extract.
-- uses: scheduled_batch
WITH stamps(table_name, stamp) AS (
    SELECT 'offices', update_timestamp FROM src_offices
    UNION ALL SELECT 'employees', update_timestamp FROM src_employees
    UNION ALL SELECT 'customers', update_timestamp FROM src_customers
    UNION ALL SELECT 'payments', update_timestamp FROM src_payments
    UNION ALL SELECT 'orders', update_timestamp FROM src_orders
    UNION ALL SELECT 'productlines', update_timestamp FROM src_productlines
    UNION ALL SELECT 'products', update_timestamp FROM src_products
    UNION ALL SELECT 'orderdetails', update_timestamp FROM src_orderdetails
), extracts AS (
    SELECT etl_batch_date, min(etl_batch_start_time) AS started
    FROM batch_control_log
    GROUP BY etl_batch_no, etl_batch_date
    HAVING bool_or(etl_batch_status = 'C')
)
SELECT table_name, stamp::DATE AS change_date, count(*) AS missed_rows,
       min(stamp) AS first_update, max(stamp) AS last_update
FROM stamps
ANTI JOIN extracts ON stamp BETWEEN etl_batch_date AND started
WHERE stamp < (SELECT batch_day FROM scheduled_batch)
GROUP BY ALL
