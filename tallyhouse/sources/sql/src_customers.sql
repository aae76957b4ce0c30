-- The customers after their way through CSV, on which empty text becomes null.
SELECT * REPLACE (
    nullif(customername, '') AS customername,
    nullif(contactlastname, '') AS contactlastname,
    nullif(contactfirstname, '') AS contactfirstname,
    nullif(phone, '') AS phone,
    nullif(addressline1, '') AS addressline1,
    nullif(addressline2, '') AS addressline2,
    nullif(city, '') AS city,
    nullif(state, '') AS state,
    nullif(postalcode, '') AS postalcode,
    nullif(country, '') AS country
) FROM main.src_customers
