-- Each past buyer's orders before the batch date, and whether another came in the 60 days from it.
-- uses: current_orders, scheduled_batch
SELECT customernumber, count(*) FILTER (age > 0) AS order_count,
       min(age::INT) FILTER (age > 0) AS recency_days, bool_or(-age BETWEEN 0 AND 59) AS reordered
FROM (SELECT *, (SELECT batch_day FROM scheduled_batch) - orderdate AS age FROM current_orders)
WHERE customernumber IS NOT NULL
GROUP BY customernumber
HAVING order_count > 0
