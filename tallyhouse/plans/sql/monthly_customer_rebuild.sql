-- The months of all history, each day counted once.
-- uses: customer_days, seen_lines
WITH variety AS (
    SELECT date_trunc('month', orderdate) AS month, customernumber AS buyer,
           count(DISTINCT productcode) AS products
    FROM seen_lines WHERE vantage = 'now' GROUP BY ALL
)
SELECT date_trunc('month', summary_date)::DATE AS start_of_the_month_date, customernumber,
       sum(order_count)::BIGINT AS order_count,
       sum(order_apd)::BIGINT AS order_apd,
       (sum(order_apd) > 0)::INTEGER AS order_apm,
       sum(order_amount)::DECIMAL(18, 2) AS order_amount,
       sum(order_cost_amount)::DECIMAL(18, 2) AS order_cost_amount,
       sum(order_mrp_amount)::DECIMAL(18, 2) AS order_mrp_amount,
       sum(products_ordered_qty)::BIGINT AS products_ordered_qty,
       sum(products_items_qty)::BIGINT AS products_items_qty,
       sum(cancelled_order_count)::BIGINT AS cancelled_order_count,
       sum(cancelled_order_amount)::DECIMAL(18, 2) AS cancelled_order_amount,
       sum(cancelled_order_apd)::BIGINT AS cancelled_order_apd,
       (sum(cancelled_order_apd) > 0)::INTEGER AS cancelled_order_apm,
       sum(shipped_order_count)::BIGINT AS shipped_order_count,
       sum(shipped_order_amount)::DECIMAL(18, 2) AS shipped_order_amount,
       sum(shipped_order_apd)::BIGINT AS shipped_order_apd,
       (sum(shipped_order_apd) > 0)::INTEGER AS shipped_order_apm,
       sum(payment_apd)::BIGINT AS payment_apd,
       (sum(payment_apd) > 0)::INTEGER AS payment_apm,
       sum(payment_amount)::DECIMAL(18, 2) AS payment_amount,
       sum(new_customer_apd)::BIGINT AS new_customer_apd,
       (sum(new_customer_apd) > 0)::INTEGER AS new_customer_apm,
       sum(new_customer_paid_apd)::BIGINT AS new_customer_paid_apd,
       (sum(new_customer_paid_apd) > 0)::INTEGER AS new_customer_paid_apm,
       coalesce(max(products), 0) AS distinct_products
FROM customer_days
LEFT JOIN variety ON buyer = customernumber AND month = date_trunc('month', summary_date)
WHERE vantage = 'now'
GROUP BY 1, 2
