-- The stock of each product against open and recent orders.
-- uses: current_products, current_orders, current_orderdetails, scheduled_batch
WITH live AS (
    SELECT productcode, quantityordered, shippeddate,
           (SELECT batch_day FROM scheduled_batch) - orderdate AS age
    FROM current_orderdetails JOIN current_orders USING (ordernumber)
    WHERE cancelleddate IS NULL
)
SELECT productcode, quantityinstock,
       coalesce(sum(quantityordered) FILTER (shippeddate IS NULL), 0)::BIGINT AS open_quantity,
       coalesce(sum(quantityordered) FILTER (age BETWEEN 1 AND 90), 0)::BIGINT AS recent_quantity,
       quantityinstock - open_quantity AS free_quantity,
       if(recent_quantity > 0, 90 * free_quantity / recent_quantity, NULL) AS cover_days
FROM current_products
LEFT JOIN live USING (productcode)
GROUP BY productcode, quantityinstock
