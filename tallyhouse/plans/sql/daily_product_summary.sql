-- The product days from the batch date on.
-- uses: product_days, scheduled_batch
SELECT * EXCLUDE (vantage, is_alone)
FROM product_days
WHERE vantage = 'now' AND summary_date >= (SELECT batch_day FROM scheduled_batch)
