-- The order fact, without its ids.
-- uses: stored_orders
SELECT ordernumber AS src_ordernumber, orderdate, requireddate,
       shippeddate, cancelleddate, status, customernumber AS src_customernumber,
       own.create_timestamp AS src_create_timestamp, own.update_timestamp AS src_update_timestamp,
       own.etl_batch_no, own.etl_batch_date, own.updated
FROM stored_orders AS own
