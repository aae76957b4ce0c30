-- Every archived payment record, good or bad.
-- uses: archived_records
SELECT record_id, batch_date, is_bad,
       fields[1].i AS customernumber, fields[2].s AS checknumber, fields[3].d AS paymentdate,
       fields[4].m AS amount, fields[5].t AS create_timestamp, fields[6].t AS update_timestamp
FROM archived_records
WHERE table_name = 'payments'
