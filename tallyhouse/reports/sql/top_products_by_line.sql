-- The ten best sellers of each month and line.
-- uses: dated_details, current_products
WITH sales AS (
    SELECT order_month, productline, productcode, sum(worth)::DECIMAL(18, 2) AS order_amount
    FROM dated_details JOIN current_products USING (productcode)
    GROUP BY ALL
)
SELECT sales.order_month, sales.productline,
       (row_number() OVER (line ORDER BY sales.order_amount DESC, sales.productcode))::INTEGER
           AS place,
       sales.productcode, sales.order_amount,
       (sum(sales.order_amount) OVER line)::DECIMAL(18, 2) AS line_amount,
       earlier.order_amount AS previous_amount
FROM sales
LEFT JOIN sales AS earlier
    ON earlier.productcode = sales.productcode
    AND earlier.order_month = sales.order_month - INTERVAL 1 MONTH
WINDOW line AS (PARTITION BY sales.order_month, sales.productline)
QUALIFY place <= 10
