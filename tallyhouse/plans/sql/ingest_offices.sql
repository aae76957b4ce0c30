-- The offices changed since the batch date, with empty text as null.
-- uses: scheduled_batch
SELECT nullif(officecode, '') AS officecode, nullif(city, '') AS city, nullif(phone, '') AS phone,
       nullif(addressline1, '') AS addressline1, nullif(addressline2, '') AS addressline2,
       nullif(state, '') AS state, nullif(country, '') AS country,
       nullif(postalcode, '') AS postalcode, nullif(territory, '') AS territory, create_timestamp,
       update_timestamp
FROM src_offices
WHERE update_timestamp >= (SELECT batch_day FROM scheduled_batch)
