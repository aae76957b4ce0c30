-- The customers from three vantages: the source on the 'eve' of the batch date, which is also what
-- the initial batch stores; the source 'now'; and the 'warehouse' after the scheduled batch.
-- uses: staged_customers, current_customers, stored_customers
SELECT 'eve' AS vantage, * FROM staged_customers WHERE load_no = 1
UNION ALL BY NAME SELECT 'now' AS vantage, * FROM current_customers
UNION ALL BY NAME SELECT 'warehouse' AS vantage, * FROM stored_customers
