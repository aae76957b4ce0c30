-- The employees changed since the batch date, with empty text as null.
-- uses: scheduled_batch
SELECT employeenumber, nullif(lastname, '') AS lastname, nullif(firstname, '') AS firstname,
       nullif(extension, '') AS extension, nullif(email, '') AS email, reportsto,
       nullif(jobtitle, '') AS jobtitle, nullif(officecode, '') AS officecode, create_timestamp,
       update_timestamp
FROM src_employees
WHERE update_timestamp >= (SELECT batch_day FROM scheduled_batch)
