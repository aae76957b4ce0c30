-- The employee dimension, without its ids. Lacking a present manager, the first load's stays.
-- uses: stored_employees
SELECT own.employeenumber, own.lastname, own.firstname, own.extension,
       own.email, own.reportsto, own.jobtitle, own.officecode,
       coalesce(present.employeenumber, former.employeenumber) AS manager_number,
       own.create_timestamp AS src_create_timestamp, own.update_timestamp AS src_update_timestamp,
       own.etl_batch_no, own.etl_batch_date, own.updated
FROM stored_employees AS own
LEFT JOIN stored_employees AS present ON present.employeenumber = own.reportsto
LEFT JOIN stored_employees AS former
    ON former.employeenumber = own.first_reportsto AND former.first_load = 1 AND own.first_load = 1
