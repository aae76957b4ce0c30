-- The log with one more open attempt at the scheduled batch.
-- uses: scheduled_batch
SELECT * FROM batch_control_log
UNION ALL
SELECT batch_no, batch_day, 'O', batch_day + INTERVAL 36 HOUR, NULL FROM scheduled_batch
