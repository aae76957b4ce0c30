-- Each staged customer against its version from before the batch date.
-- uses: staged_customers, ingest_customers
WITH compared AS (
    SELECT customernumber, b.load_no IS NULL AS is_new,
        nullif(concat_ws(',',
            if(a.customername IS DISTINCT FROM b.customername, 'customername', NULL),
            if(a.contactlastname IS DISTINCT FROM b.contactlastname, 'contactlastname', NULL),
            if(a.contactfirstname IS DISTINCT FROM b.contactfirstname, 'contactfirstname', NULL),
            if(a.phone IS DISTINCT FROM b.phone, 'phone', NULL),
            if(a.addressline1 IS DISTINCT FROM b.addressline1, 'addressline1', NULL),
            if(a.addressline2 IS DISTINCT FROM b.addressline2, 'addressline2', NULL),
            if(a.city IS DISTINCT FROM b.city, 'city', NULL),
            if(a.state IS DISTINCT FROM b.state, 'state', NULL),
            if(a.postalcode IS DISTINCT FROM b.postalcode, 'postalcode', NULL),
            if(a.country IS DISTINCT FROM b.country, 'country', NULL),
            if(a.salesrepemployeenumber IS DISTINCT FROM b.salesrepemployeenumber,
               'salesrepemployeenumber', NULL),
            if(a.creditlimit IS DISTINCT FROM b.creditlimit, 'creditlimit', NULL)
        ), '') AS differences
    FROM (SELECT * FROM staged_customers WHERE load_no = 2) AS a
    LEFT JOIN (SELECT * FROM staged_customers WHERE load_no = 1) AS b USING (customernumber)
)
SELECT customernumber,
       if(is_new, 'new', if(differences IS NULL, 'unchanged', 'changed')) AS change_kind,
       if(is_new, NULL, differences) AS changed_columns, count(*) AS staged_versions
FROM compared
JOIN ingest_customers USING (customernumber)
GROUP BY ALL
