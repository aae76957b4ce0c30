-- The order detail fact, without its ids.
-- uses: stored_orderdetails
SELECT ordernumber AS src_ordernumber, productcode AS src_productcode,
       quantityordered, priceeach, orderlinenumber,
       own.create_timestamp AS src_create_timestamp, own.update_timestamp AS src_update_timestamp,
       own.etl_batch_no, own.etl_batch_date, own.updated
FROM stored_orderdetails AS own
