-- The days that a customer ended above the limit in force.
-- uses: valued_orders, ranked_customers
WITH limits AS (
    SELECT *, update_timestamp::DATE AS day
    FROM ranked_customers
    QUALIFY staleness = min(staleness) OVER (PARTITION BY customernumber, day)
), moves(customernumber, balance_date, amount) AS (
    SELECT customernumber, orderdate, worth FROM valued_orders WHERE cancelleddate IS NULL
    UNION ALL
    SELECT customernumber, paymentdate, -amount FROM src_payments WHERE update_timestamp IS NOT NULL
), balances AS (
    SELECT DISTINCT customernumber, balance_date,
           sum(coalesce(amount, 0)) OVER (PARTITION BY customernumber ORDER BY balance_date) AS owed
    FROM moves
    WHERE balance_date IS NOT NULL
)
SELECT balances.customernumber, balance_date, owed::DECIMAL(18, 2) AS balance, creditlimit,
       (owed - creditlimit)::DECIMAL(18, 2) AS excess
FROM balances
ASOF JOIN limits ON limits.customernumber = balances.customernumber AND balance_date >= day
WHERE owed > creditlimit
