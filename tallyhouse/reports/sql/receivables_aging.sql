-- What is left of each invoice once payments have settled the ones before it.
-- uses: valued_orders, scheduled_batch
WITH credits AS (
    SELECT customernumber, sum(amount) AS credit
    FROM src_payments JOIN scheduled_batch ON paymentdate < batch_day
    WHERE update_timestamp IS NOT NULL
    GROUP BY ALL
), invoices AS (
    SELECT customernumber, shippeddate, batch_day - shippeddate AS age,
           least(worth,
                 sum(worth) OVER (PARTITION BY customernumber ORDER BY shippeddate, ordernumber)
                        - greatest(credit, 0)) AS due
    FROM valued_orders
    JOIN scheduled_batch ON shippeddate < batch_day
    LEFT JOIN credits USING (customernumber)
    WHERE customernumber IS NOT NULL AND status = 'Shipped' AND worth > 0
)
SELECT customernumber, sum(due)::DECIMAL(18, 2) AS open_total,
       sum(if(age <= 30, due, 0))::DECIMAL(18, 2) AS open_1_30,
       sum(if(age > 30 AND age <= 60, due, 0))::DECIMAL(18, 2) AS open_31_60,
       sum(if(age > 60 AND age <= 90, due, 0))::DECIMAL(18, 2) AS open_61_90,
       sum(if(age > 90, due, 0))::DECIMAL(18, 2) AS open_over_90,
       min(shippeddate) AS oldest_open_date
FROM invoices
WHERE due > 0
GROUP BY ALL
