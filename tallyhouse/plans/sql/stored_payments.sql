-- The payments whose load knew their customer.
-- uses: staged_payments, stored_customers
SELECT staged.*
FROM staged_payments AS staged
JOIN stored_customers USING (customernumber)
WHERE first_load <= staged.load_no
