-- How recently, how often and how much each buyer ordered before the batch date.
-- uses: valued_orders, scheduled_batch
SELECT customernumber, min(batch_day - orderdate)::INT AS recency_days, count(*) AS order_count,
       greatest(sum(worth), 0)::DECIMAL(18, 2) AS order_amount
FROM valued_orders
JOIN scheduled_batch ON orderdate < batch_day
WHERE customernumber IS NOT NULL
GROUP BY customernumber
