-- The products changed since the batch date, with empty text as null.
-- uses: scheduled_batch
SELECT nullif(productcode, '') AS productcode, nullif(productname, '') AS productname,
       nullif(productscale, '') AS productscale, nullif(productvendor, '') AS productvendor,
       quantityinstock, buyprice, msrp, nullif(productline, '') AS productline, create_timestamp,
       update_timestamp
FROM src_products
WHERE update_timestamp >= (SELECT batch_day FROM scheduled_batch)
