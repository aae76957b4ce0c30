-- The log with every attempt at the scheduled batch closed.
-- uses: scheduled_batch
SELECT etl_batch_no, etl_batch_date,
       if(batch_no IS NULL, etl_batch_status, 'C') AS etl_batch_status, etl_batch_start_time,
       coalesce(batch_day + INTERVAL 37 HOUR, etl_batch_end_time) AS etl_batch_end_time
FROM batch_control_log
LEFT JOIN scheduled_batch ON etl_batch_no = batch_no
