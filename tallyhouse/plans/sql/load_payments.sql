-- The payment fact, without its ids.
-- uses: stored_payments
SELECT customernumber AS src_customernumber, checknumber, paymentdate, amount,
       own.create_timestamp AS src_create_timestamp, own.update_timestamp AS src_update_timestamp,
       own.etl_batch_no, own.etl_batch_date
FROM stored_payments AS own
