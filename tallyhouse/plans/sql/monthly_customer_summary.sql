-- Each month has up to two sides: what the initial batch stored, and what the scheduled batch adds
-- from the days of both. A sum that is null on a side is null in all.
-- uses: customer_days, scheduled_batch
WITH sides AS (
    SELECT date_trunc('month', summary_date)::DATE AS start_of_the_month_date, customernumber,
           batch_no, sum(COLUMNS('_(count|apd|amount|qty)$'))
    FROM (
        SELECT *, 0 AS batch_no
        FROM customer_days
        WHERE vantage = 'eve' AND summary_date >= DATE '1970-01-01'
        UNION ALL
        SELECT customer_days.*, batch_no
        FROM customer_days JOIN scheduled_batch ON summary_date >= batch_day
        WHERE vantage IN ('eve', 'now')
    )
    GROUP BY ALL
)
SELECT start_of_the_month_date, customernumber,
       sum(order_count)::BIGINT AS order_count,
       sum(order_apd)::BIGINT AS order_apd,
       (sum(order_apd) > 0)::INTEGER AS order_apm,
       if(count(order_amount) = count(*), sum(order_amount), NULL)::DECIMAL(18, 2) AS order_amount,
       if(count(order_cost_amount) = count(*), sum(order_cost_amount), NULL)::DECIMAL(18, 2)
           AS order_cost_amount,
       if(count(order_mrp_amount) = count(*), sum(order_mrp_amount), NULL)::DECIMAL(18, 2)
           AS order_mrp_amount,
       sum(products_ordered_qty)::BIGINT AS products_ordered_qty,
       if(count(products_items_qty) = count(*), sum(products_items_qty), NULL)::BIGINT
           AS products_items_qty,
       sum(cancelled_order_count)::BIGINT AS cancelled_order_count,
       if(count(cancelled_order_amount) = count(*), sum(cancelled_order_amount),
          NULL)::DECIMAL(18, 2)
           AS cancelled_order_amount,
       sum(cancelled_order_apd)::BIGINT AS cancelled_order_apd,
       (sum(cancelled_order_apd) > 0)::INTEGER AS cancelled_order_apm,
       sum(shipped_order_count)::BIGINT AS shipped_order_count,
       if(count(shipped_order_amount) = count(*), sum(shipped_order_amount), NULL)::DECIMAL(18, 2)
           AS shipped_order_amount,
       sum(shipped_order_apd)::BIGINT AS shipped_order_apd,
       (sum(shipped_order_apd) > 0)::INTEGER AS shipped_order_apm,
       sum(payment_apd)::BIGINT AS payment_apd,
       (sum(payment_apd) > 0)::INTEGER AS payment_apm,
       if(count(payment_amount) = count(*), sum(payment_amount), NULL)::DECIMAL(18, 2)
           AS payment_amount,
       sum(new_customer_apd)::BIGINT AS new_customer_apd,
       (sum(new_customer_apd) > 0)::INTEGER AS new_customer_apm,
       sum(new_customer_paid_apd)::BIGINT AS new_customer_paid_apd,
       (sum(new_customer_paid_apd) > 0)::INTEGER AS new_customer_paid_apm,
       max(batch_no) AS etl_batch_no, count(*) = 2 AS updated
FROM sides
GROUP BY start_of_the_month_date, customernumber
