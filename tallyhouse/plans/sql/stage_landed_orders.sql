-- The records of the files of orders that have no bad record.
-- uses: archived_records
SELECT record_id, batch_date,
       fields[1].i AS ordernumber, fields[2].d AS orderdate, fields[3].d AS requireddate,
       fields[4].d AS shippeddate, fields[5].s AS status, fields[6].i AS customernumber,
       fields[7].t AS create_timestamp, fields[8].t AS update_timestamp,
       fields[9].d AS cancelleddate
FROM archived_records
WHERE table_name = 'orders'
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY object_key)
