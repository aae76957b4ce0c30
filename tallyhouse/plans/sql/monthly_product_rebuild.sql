-- Each product's months, from its days as they stand now.
-- uses: product_days
SELECT date_trunc('month', summary_date)::DATE AS start_of_the_month_date, productcode,
       sum(customer_apd)::BIGINT AS customer_apd,
       max(customer_apd) AS customer_apm,
       sum(product_cost_amount)::DECIMAL(18, 2) AS product_cost_amount,
       sum(product_mrp_amount)::DECIMAL(18, 2) AS product_mrp_amount,
       sum(cancelled_product_qty)::BIGINT AS cancelled_product_qty,
       sum(cancelled_cost_amount)::DECIMAL(18, 2) AS cancelled_cost_amount,
       sum(cancelled_mrp_amount)::DECIMAL(18, 2) AS cancelled_mrp_amount,
       sum(cancelled_order_apd)::BIGINT AS cancelled_order_apd,
       max(cancelled_order_apd) AS cancelled_order_apm
FROM product_days
WHERE vantage = 'now'
GROUP BY ALL
