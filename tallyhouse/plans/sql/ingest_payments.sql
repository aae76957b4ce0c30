-- The payments changed since the batch date, with empty text as null.
-- uses: scheduled_batch
SELECT customernumber, nullif(checknumber, '') AS checknumber, paymentdate, amount,
       create_timestamp, update_timestamp
FROM src_payments
WHERE update_timestamp >= (SELECT batch_day FROM scheduled_batch)
