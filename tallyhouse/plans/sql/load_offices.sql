-- The office dimension, without its ids.
-- uses: stored_offices
SELECT officecode, city, phone, addressline1, addressline2, state, country,
       postalcode, territory,
       own.create_timestamp AS src_create_timestamp, own.update_timestamp AS src_update_timestamp,
       own.etl_batch_no, own.etl_batch_date, own.updated
FROM stored_offices AS own
