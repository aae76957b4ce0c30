-- The orders that are new in the scheduled batch, their lead time, and whether they were cancelled.
-- uses: current_orders, staged_orders
SELECT ordernumber, coalesce(requireddate - orderdate, 0)::INT AS lead_days,
       cancelleddate IS NOT NULL AS cancelled
FROM current_orders
WHERE ordernumber NOT IN (SELECT ordernumber FROM staged_orders WHERE load_no = 1)
