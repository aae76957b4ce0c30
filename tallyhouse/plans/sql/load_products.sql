-- The product dimension, without its ids.
-- uses: stored_products
SELECT productcode AS src_productcode, productname, productscale, productvendor,
       quantityinstock, buyprice, msrp, productline,
       own.create_timestamp AS src_create_timestamp, own.update_timestamp AS src_update_timestamp,
       own.etl_batch_no, own.etl_batch_date, own.updated
FROM stored_products AS own
