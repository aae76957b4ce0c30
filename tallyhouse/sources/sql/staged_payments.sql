-- Every stamped payment, with the load that takes it.
-- uses: first_loads
SELECT * EXCLUDE (stamps_from, stamps_before)
FROM src_payments
JOIN first_loads ON update_timestamp >= stamps_from AND update_timestamp < stamps_before
