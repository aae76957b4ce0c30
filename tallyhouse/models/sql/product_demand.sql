-- The units of each product ordered so far in the batch date's month, and in the month after.
-- uses: current_orders, current_orderdetails, scheduled_batch
SELECT productcode, coalesce(sum(quantityordered) FILTER (ahead = 0), 0) AS previous_quantity,
       coalesce(sum(quantityordered) FILTER (ahead = 1), 0) AS actual_quantity
FROM (
    SELECT *, datediff('month', (SELECT batch_day FROM scheduled_batch), orderdate) AS ahead
    FROM current_orders
)
JOIN current_orderdetails USING (ordernumber)
GROUP BY productcode
HAVING min(ahead) < 1
