-- Every day of every product, from each vantage. Only a lone activity may be negative or null.
-- uses: seen_lines
WITH placed AS (
    SELECT vantage, productcode, orderdate AS summary_date, true AS occurs,
           sum(charged) AS amount, sum(listed) AS listed
    FROM seen_lines GROUP BY ALL
), voided AS (
    SELECT vantage, productcode, cancelleddate AS summary_date, true AS occurs,
           count(DISTINCT ordernumber) AS orders, sum(charged) AS amount, sum(listed) AS listed
    FROM seen_lines GROUP BY ALL
)
SELECT vantage, summary_date, productcode,
       list_count([placed.occurs, voided.occurs]) = 1 AS is_alone,
       1 AS customer_apd,
       if(is_alone AND placed.occurs, placed.amount, greatest(placed.amount, 0))::DECIMAL(18, 2)
           AS product_cost_amount,
       if(is_alone AND placed.occurs, placed.listed, greatest(placed.listed, 0))::DECIMAL(18, 2)
           AS product_mrp_amount,
       coalesce(voided.orders, 0) AS cancelled_product_qty,
       if(is_alone AND voided.occurs, voided.amount, greatest(voided.amount, 0))::DECIMAL(18, 2)
           AS cancelled_cost_amount,
       if(is_alone AND voided.occurs, voided.listed, greatest(voided.listed, 0))::DECIMAL(18, 2)
           AS cancelled_mrp_amount,
       (voided.occurs IS NOT NULL)::INTEGER AS cancelled_order_apd
FROM placed
FULL JOIN voided USING (vantage, productcode, summary_date)
WHERE summary_date IS NOT NULL
