-- The records of the files of customers that have no bad record.
-- uses: archived_records
SELECT record_id, batch_date,
       fields[1].i AS customernumber, fields[2].s AS customername, fields[3].s AS contactlastname,
       fields[4].s AS contactfirstname, fields[5].s AS phone, fields[6].s AS addressline1,
       fields[7].s AS addressline2, fields[8].s AS city, fields[9].s AS state,
       fields[10].s AS postalcode, fields[11].s AS country,
       fields[12].i AS salesrepemployeenumber, fields[13].m AS creditlimit,
       fields[14].t AS create_timestamp, fields[15].t AS update_timestamp
FROM archived_records
WHERE table_name = 'customers'
QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY object_key)
