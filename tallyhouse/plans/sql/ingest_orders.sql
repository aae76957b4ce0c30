-- The orders changed since the batch date, with empty text as null.
-- uses: scheduled_batch
SELECT ordernumber, orderdate, requireddate, shippeddate, nullif(status, '') AS status,
       customernumber, create_timestamp, update_timestamp, cancelleddate
FROM src_orders
WHERE update_timestamp >= (SELECT batch_day FROM scheduled_batch)
