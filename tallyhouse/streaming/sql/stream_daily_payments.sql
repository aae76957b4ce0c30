-- The distinct payments of each customer and day.
SELECT paymentdate AS summary_date, customernumber, count(*) AS payment_count,
       sum(amount)::DECIMAL(18, 2) AS payment_amount, max(update_timestamp) AS last_update
FROM (SELECT DISTINCT * FROM src_payments)
WHERE update_timestamp IS NOT NULL AND paymentdate IS NOT NULL AND customernumber IS NOT NULL
GROUP BY ALL
