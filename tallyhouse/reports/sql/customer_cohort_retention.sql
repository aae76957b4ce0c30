-- The buyers of each cohort in each later month.
-- uses: current_customers, current_orders
WITH cohorts AS (
    SELECT customernumber, date_trunc('month', create_timestamp)::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM current_customers
)
SELECT cohort_month, date_diff('month', cohort_month, orderdate)::INTEGER AS month_offset,
       cohort_size, count(DISTINCT customernumber) AS active_customers, count(*) AS order_count,
       active_customers / cohort_size AS retention
FROM cohorts
JOIN current_orders USING (customernumber)
WHERE month_offset >= 0
GROUP BY cohort_month, month_offset, cohort_size
