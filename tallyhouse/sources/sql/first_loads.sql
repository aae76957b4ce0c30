-- The initial and the scheduled batch, each with the window of stamps that it takes.
-- uses: scheduled_batch
SELECT 1 AS load_no, 0::BIGINT AS etl_batch_no, DATE '1970-01-01' AS etl_batch_date,
       TIMESTAMP '-infinity' AS stamps_from, batch_day::TIMESTAMP AS stamps_before
FROM scheduled_batch
UNION ALL
SELECT 2, batch_no, batch_day, batch_day::TIMESTAMP, TIMESTAMP 'infinity'
FROM scheduled_batch
