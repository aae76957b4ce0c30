-- The checks that appear more than once.
SELECT customernumber, checknumber, count(*) AS copies,
       if(count(DISTINCT (paymentdate, amount)) = 1, 'resent', 'corrected') AS kind,
       coalesce(sum(amount), 0)::DECIMAL(18, 2) AS booked_amount,
       coalesce(first(amount ORDER BY update_timestamp DESC, paymentdate DESC, amount DESC), 0)
           ::DECIMAL(18, 2) AS newest_amount,
       (booked_amount - newest_amount)::DECIMAL(18, 2) AS excess_amount
FROM src_payments
WHERE update_timestamp IS NOT NULL AND customernumber IS NOT NULL AND checknumber IS NOT NULL
GROUP BY customernumber, checknumber
HAVING count(*) > 1
