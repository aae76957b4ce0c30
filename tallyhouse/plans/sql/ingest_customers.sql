-- The customers changed since the batch date, with empty text as null.
-- uses: scheduled_batch
SELECT customernumber, nullif(customername, '') AS customername,
       nullif(contactlastname, '') AS contactlastname,
       nullif(contactfirstname, '') AS contactfirstname, nullif(phone, '') AS phone,
       nullif(addressline1, '') AS addressline1, nullif(addressline2, '') AS addressline2,
       nullif(city, '') AS city, nullif(state, '') AS state, nullif(postalcode, '') AS postalcode,
       nullif(country, '') AS country, salesrepemployeenumber, creditlimit, create_timestamp,
       update_timestamp
FROM src_customers
WHERE update_timestamp >= (SELECT batch_day FROM scheduled_batch)
