-- Who bought what, and whether before the batch date.
-- uses: current_orders, current_orderdetails, scheduled_batch
SELECT customernumber, productcode, orderdate < (SELECT batch_day FROM scheduled_batch) AS is_past
FROM current_orderdetails
JOIN current_orders USING (ordernumber)
WHERE customernumber IS NOT NULL AND orderdate IS NOT NULL
