-- The batch to run now.
SELECT etl_batch_no AS batch_no, etl_batch_date AS batch_day
FROM batch_control
ORDER BY etl_batch_no DESC
LIMIT 1
