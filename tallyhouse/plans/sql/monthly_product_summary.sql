-- Each month has up to two sides: what the initial batch stored, and what the scheduled batch adds
-- from the days of both. A sum that is null on a side is null in all.
-- uses: product_days, scheduled_batch
WITH sides AS (
    SELECT date_trunc('month', summary_date)::DATE AS start_of_the_month_date, productcode,
           batch_no, sum(COLUMNS('_(count|apd|amount|qty)$'))
    FROM (
        SELECT *, 0 AS batch_no
        FROM product_days
        WHERE vantage = 'eve' AND summary_date >= DATE '1970-01-01'
        UNION ALL
        SELECT product_days.*, batch_no
        FROM product_days JOIN scheduled_batch ON summary_date >= batch_day
        WHERE vantage IN ('eve', 'now')
    )
    GROUP BY ALL
)
SELECT start_of_the_month_date, productcode,
       sum(customer_apd)::BIGINT AS customer_apd,
       (sum(customer_apd) > 0)::INTEGER AS customer_apm,
       if(count(product_cost_amount) = count(*), sum(product_cost_amount), NULL)::DECIMAL(18, 2)
           AS product_cost_amount,
       if(count(product_mrp_amount) = count(*), sum(product_mrp_amount), NULL)::DECIMAL(18, 2)
           AS product_mrp_amount,
       sum(cancelled_product_qty)::BIGINT AS cancelled_product_qty,
       if(count(cancelled_cost_amount) = count(*), sum(cancelled_cost_amount), NULL)::DECIMAL(18, 2)
           AS cancelled_cost_amount,
       if(count(cancelled_mrp_amount) = count(*), sum(cancelled_mrp_amount), NULL)::DECIMAL(18, 2)
           AS cancelled_mrp_amount,
       sum(cancelled_order_apd)::BIGINT AS cancelled_order_apd,
       (sum(cancelled_order_apd) > 0)::INTEGER AS cancelled_order_apm,
       max(batch_no) AS etl_batch_no, count(*) = 2 AS updated
FROM sides
GROUP BY start_of_the_month_date, productcode
