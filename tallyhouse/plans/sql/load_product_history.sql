-- Each product has a row from its first load, and a second if the next load changed its list
-- price.
-- uses: stored_products, staged_products
WITH steps AS (
    SELECT early, late, coalesce(early.msrp <> late.msrp, false) AS changed
    FROM stored_products AS late
    JOIN staged_products AS early
        ON early.productcode = late.productcode AND early.load_no = late.first_load
)
SELECT early.productcode, early.msrp, early.etl_batch_date AS effective_from_date,
       if(changed, late.etl_batch_date - 1, NULL) AS effective_to_date,
       if(changed, 0, 1) AS dw_active_record_ind, early.etl_batch_no AS create_etl_batch_no,
       if(changed, late.etl_batch_no, NULL) AS update_etl_batch_no,
       if(changed, late.etl_batch_date, NULL) AS update_etl_batch_date
FROM steps
UNION ALL
SELECT late.productcode, late.msrp, late.etl_batch_date, NULL, 1, late.etl_batch_no,
       NULL, NULL
FROM steps
WHERE changed
