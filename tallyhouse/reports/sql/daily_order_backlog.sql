-- Every detail on every day on which its order is open.
-- uses: current_orders, current_orderdetails, current_products
WITH open_days AS (
    SELECT ordernumber, requireddate,
           unnest(generate_series(
               orderdate,
               least(shippeddate - 1, cancelleddate - 1,
                     (SELECT max(update_timestamp)::DATE FROM src_orders)),
               INTERVAL 1 DAY))::DATE AS backlog_date
    FROM current_orders
)
SELECT backlog_date, productline, count(DISTINCT ordernumber) AS open_orders,
       coalesce(sum(quantityordered), 0)::BIGINT AS open_units,
       coalesce(sum(quantityordered * priceeach), 0)::DECIMAL(18, 2) AS open_amount,
       count(DISTINCT ordernumber) FILTER (requireddate < backlog_date) AS overdue_orders,
       coalesce(sum(quantityordered * priceeach) FILTER (requireddate < backlog_date), 0)
           ::DECIMAL(18, 2) AS overdue_amount
FROM open_days
JOIN current_orderdetails USING (ordernumber)
LEFT JOIN current_products USING (productcode)
GROUP BY backlog_date, productline
