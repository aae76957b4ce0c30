-- Each detail at the prices of its order day and of today.
-- uses: dated_details, ranked_products, current_products
WITH days AS (
    SELECT *, update_timestamp::DATE AS day
    FROM ranked_products
    QUALIFY staleness = min(staleness) OVER (PARTITION BY productcode, day)
)
SELECT order_month, days.productline, count(*) AS line_count,
       sum(worth)::DECIMAL(18, 2) AS order_amount,
       coalesce(sum(quantityordered * days.buyprice), 0)::DECIMAL(18, 2) AS historic_cost,
       coalesce(sum(quantityordered * days.msrp), 0)::DECIMAL(18, 2) AS historic_list,
       coalesce(sum(quantityordered * today.buyprice), 0)::DECIMAL(18, 2) AS current_cost,
       coalesce(sum(quantityordered * today.msrp), 0)::DECIMAL(18, 2) AS current_list
FROM dated_details AS sold
ASOF JOIN days ON days.productcode = sold.productcode AND orderdate >= day
JOIN current_products AS today ON today.productcode = sold.productcode
GROUP BY ALL
