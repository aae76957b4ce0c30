-- Each order after one batch per day.
-- uses: ranked_orders, ranked_customers
WITH days AS (
    SELECT *, update_timestamp::DATE AS day
    FROM ranked_orders
    QUALIFY staleness = min(staleness) OVER (PARTITION BY ordernumber, day)
), inserts AS (
    SELECT *
    FROM days
    SEMI JOIN ranked_customers AS buyers
        ON buyers.customernumber = days.customernumber AND buyers.update_timestamp::DATE <= day
    QUALIFY day = min(day) OVER (PARTITION BY ordernumber)
)
SELECT ordernumber, inserts.orderdate, inserts.customernumber, days.requireddate, days.shippeddate,
       days.cancelleddate, days.status, inserts.day AS inserted_on, days.day AS etl_batch_date,
       count(*) OVER (PARTITION BY ordernumber) - 1 AS update_count
FROM inserts
JOIN days USING (ordernumber)
WHERE days.day >= inserts.day
QUALIFY days.staleness = 1
