-- Each customer has a row from its first load, and a second if the next load changed its credit
-- limit.
-- uses: stored_customers, staged_customers
WITH steps AS (
    SELECT early, late, coalesce(early.creditlimit <> late.creditlimit, false) AS changed
    FROM stored_customers AS late
    JOIN staged_customers AS early
        ON early.customernumber = late.customernumber AND early.load_no = late.first_load
)
SELECT early.customernumber, early.creditlimit, early.etl_batch_date AS effective_from_date,
       if(changed, late.etl_batch_date - 1, NULL) AS effective_to_date,
       if(changed, 0, 1) AS dw_active_record_ind, early.etl_batch_no AS create_etl_batch_no,
       if(changed, late.etl_batch_no, NULL) AS update_etl_batch_no,
       if(changed, late.etl_batch_date, NULL) AS update_etl_batch_date
FROM steps
UNION ALL
SELECT late.customernumber, late.creditlimit, late.etl_batch_date, NULL, 1, late.etl_batch_no,
       NULL, NULL
FROM steps
WHERE changed
