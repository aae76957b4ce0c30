-- The product line dimension, without its ids.
-- uses: stored_productlines
SELECT productline,
       own.create_timestamp AS src_create_timestamp, own.update_timestamp AS src_update_timestamp,
       own.etl_batch_no, own.etl_batch_date, own.updated
FROM stored_productlines AS own
