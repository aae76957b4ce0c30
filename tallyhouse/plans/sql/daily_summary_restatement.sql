-- The past customer days that look different now than on the eve of the batch date.
-- uses: customer_days, scheduled_batch
WITH past AS (
    SELECT *, [order_count, order_amount, cancelled_order_amount, shipped_order_amount,
               payment_amount] AS compared
    FROM customer_days
    WHERE summary_date < (SELECT batch_day FROM scheduled_batch)
)
SELECT summary_date, customernumber,
       CASE WHEN eve.vantage IS NULL THEN 'added' WHEN now.vantage IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       now.order_count, now.order_amount, now.cancelled_order_amount, now.shipped_order_amount,
       now.payment_amount, eve.order_amount AS old_order_amount,
       eve.payment_amount AS old_payment_amount
FROM (SELECT * FROM past WHERE vantage = 'eve') AS eve
FULL JOIN (SELECT * FROM past WHERE vantage = 'now') AS now USING (summary_date, customernumber)
WHERE eve.compared IS DISTINCT FROM now.compared
