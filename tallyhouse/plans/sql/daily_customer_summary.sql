-- The customer days from the batch date on.
-- uses: customer_days, scheduled_batch
SELECT * EXCLUDE (vantage, is_alone)
FROM customer_days
WHERE vantage = 'now' AND summary_date >= (SELECT batch_day FROM scheduled_batch)
