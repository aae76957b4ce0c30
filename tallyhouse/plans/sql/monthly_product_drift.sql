-- The merged product months that differ from a recount.
-- uses: monthly_product_summary, product_days
WITH recount AS (
    SELECT date_trunc('month', summary_date)::DATE AS start_of_the_month_date, productcode,
           sum(product_cost_amount) AS amount, sum(cancelled_cost_amount) AS cancelled
    FROM product_days WHERE vantage = 'now' GROUP BY ALL
)
SELECT start_of_the_month_date, productcode,
       coalesce(product_cost_amount, 0)::DECIMAL(18, 2) AS merged_amount,
       coalesce(amount, 0)::DECIMAL(18, 2) AS recounted_amount,
       coalesce(cancelled_cost_amount, 0)::DECIMAL(18, 2) AS merged_cancelled,
       coalesce(cancelled, 0)::DECIMAL(18, 2) AS recounted_cancelled,
       (merged_amount - recounted_amount)::DECIMAL(18, 2) AS drift
FROM monthly_product_summary
FULL JOIN recount USING (start_of_the_month_date, productcode)
WHERE drift <> 0 OR merged_cancelled <> recounted_cancelled
