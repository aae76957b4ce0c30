-- The productlines changed since the batch date, with empty text as null.
-- uses: scheduled_batch
SELECT nullif(productline, '') AS productline, create_timestamp, update_timestamp
FROM src_productlines
WHERE update_timestamp >= (SELECT batch_day FROM scheduled_batch)
