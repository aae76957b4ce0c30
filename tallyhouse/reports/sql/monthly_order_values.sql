-- The values of each month's orders that have details.
-- uses: valued_orders
SELECT date_trunc('month', orderdate)::DATE AS order_month, list(worth) AS order_values
FROM valued_orders
WHERE orderdate IS NOT NULL AND worth IS NOT NULL
GROUP BY ALL
