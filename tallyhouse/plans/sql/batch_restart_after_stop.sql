-- The control totals of an uninterrupted run, and three more attempts in the log.
-- uses: src_employees, src_customers, src_orders, src_products
-- uses: stored_payments, load_customer_history, customer_days, first_loads, scheduled_batch
WITH days AS (
    SELECT etl_batch_no, summary_date, customernumber, order_amount
    FROM customer_days
    JOIN first_loads ON vantage = ['eve', 'warehouse'][load_no] AND summary_date >= etl_batch_date
), sides AS (
    SELECT date_trunc('month', summary_date) AS month, customernumber, 0 AS batch_no,
           sum(order_amount) AS amount
    FROM days WHERE etl_batch_no = 0 GROUP BY ALL
    UNION ALL
    SELECT date_trunc('month', summary_date), customernumber, batch_no, sum(order_amount)
    FROM days JOIN scheduled_batch ON summary_date >= batch_day GROUP BY ALL
), entries(table_name, etl_batch_no, amount) AS (
    SELECT 'payments', etl_batch_no, amount FROM stored_payments
    UNION ALL
    SELECT 'customer_history', create_etl_batch_no, creditlimit FROM load_customer_history
    UNION ALL
    SELECT 'daily_customer_summary', etl_batch_no, order_amount FROM days
    UNION ALL
    SELECT 'monthly_customer_summary', max(batch_no), if(count(amount) = count(*), sum(amount), 0)
    FROM sides GROUP BY month, customernumber
    UNION ALL
    SELECT 'batch_control_log', batch_no, 0
    FROM batch_control_log JOIN scheduled_batch ON etl_batch_no = batch_no
    UNION ALL
    SELECT 'batch_control_log', batch_no, unnest([0, 0, 0]) FROM scheduled_batch
)
SELECT table_name, etl_batch_no, count(*) AS row_count,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS total
FROM entries
GROUP BY ALL
