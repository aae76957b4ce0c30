-- The customer dimension, without its ids.
-- uses: stored_customers, stored_employees
SELECT customernumber AS src_customernumber, customername, contactlastname,
       contactfirstname, phone, addressline1, addressline2, city, state, postalcode, country,
       salesrepemployeenumber, creditlimit, employeenumber AS sales_employee_number,
       own.create_timestamp AS src_create_timestamp, own.update_timestamp AS src_update_timestamp,
       own.etl_batch_no, own.etl_batch_date, own.updated
FROM stored_customers AS own
LEFT JOIN stored_employees AS staff
    ON employeenumber = salesrepemployeenumber AND staff.first_load <= own.load_no
