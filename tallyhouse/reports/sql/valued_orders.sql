-- The current orders with their worth, which is null only without details.
-- uses: current_orders, current_orderdetails
SELECT *
FROM current_orders
LEFT JOIN (
    SELECT ordernumber, coalesce(sum(quantityordered * priceeach), 0) AS worth
    FROM current_orderdetails GROUP BY ALL
) USING (ordernumber)
