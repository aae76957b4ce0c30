-- Orders numbered by their first load, then by their number.
-- uses: staged_orders
SELECT ordernumber, row_number() OVER (ORDER BY min(load_no), ordernumber) AS dw_order_id,
       min(load_no) AS load_no
FROM staged_orders
GROUP BY ordernumber
