-- The verdict on each archived file.
-- uses: archived_records
WITH files AS (
    SELECT object_key, count(*) FILTER (record_no <> 1) AS record_count
    FROM landing_records GROUP BY ALL
), faults AS (
    SELECT object_key, count(*) AS faults, min(record_no) AS first_bad_no
    FROM archived_records WHERE is_bad GROUP BY ALL
), named AS (
    SELECT *, split_part(object_key, '/', 1) AS name,
           try_cast(split_part(object_key, '/', 2) AS DATE) AS day,
           name IN ('customers', 'orders', 'payments') AND year(day) BETWEEN 1 AND 9999
               AND object_key = name || '/' || day || '/' || name || '.csv' AS is_staged
    FROM files
)
SELECT object_key, if(is_staged, if(faults > 0, 'rejected', 'accepted'), 'ignored') AS verdict,
       record_count, if(is_staged, coalesce(faults, 0), NULL) AS bad_count, first_bad_no
FROM named
LEFT JOIN faults USING (object_key)
