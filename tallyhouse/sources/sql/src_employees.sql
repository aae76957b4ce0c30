-- The employees after their way through CSV, on which empty text becomes null.
SELECT * REPLACE (
    nullif(lastname, '') AS lastname,
    nullif(firstname, '') AS firstname,
    nullif(extension, '') AS extension,
    nullif(email, '') AS email,
    nullif(jobtitle, '') AS jobtitle,
    nullif(officecode, '') AS officecode
) FROM main.src_employees
