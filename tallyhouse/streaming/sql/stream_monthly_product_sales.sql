-- The current details of each product and month.
-- uses: dated_details
SELECT order_month, productcode, count(*) AS line_count,
       coalesce(sum(quantityordered), 0)::BIGINT AS quantity,
       sum(worth)::DECIMAL(18, 2) AS order_amount
FROM dated_details
GROUP BY ALL
