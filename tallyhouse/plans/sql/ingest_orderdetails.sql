-- The orderdetails changed since the batch date, with empty text as null.
-- uses: scheduled_batch
SELECT ordernumber, nullif(productcode, '') AS productcode, quantityordered, priceeach,
       orderlinenumber, create_timestamp, update_timestamp
FROM src_orderdetails
WHERE update_timestamp >= (SELECT batch_day FROM scheduled_batch)
