-- The details that arrive before one of their parents.
-- uses: current_orders
WITH arrivals AS (
    SELECT ordernumber, productcode, parked_on, coalesce(COLUMNS('_day$'), DATE 'infinity')
    FROM (
        SELECT ordernumber, productcode, min(update_timestamp)::DATE AS parked_on
        FROM src_orderdetails GROUP BY ALL
    )
    LEFT JOIN current_orders USING (ordernumber)
    LEFT JOIN (
        SELECT ordernumber, min(update_timestamp)::DATE AS order_day
        FROM src_orders GROUP BY ALL
    ) USING (ordernumber)
    LEFT JOIN (
        SELECT customernumber, min(update_timestamp)::DATE AS customer_day
        FROM src_customers GROUP BY ALL
    ) USING (customernumber)
    LEFT JOIN (
        SELECT productcode, min(update_timestamp)::DATE AS product_day
        FROM src_products GROUP BY ALL
    ) USING (productcode)
)
SELECT ordernumber, productcode, parked_on,
       nullif(greatest(order_day, customer_day, product_day), DATE 'infinity') AS loaded_on,
       (loaded_on - parked_on)::INTEGER AS wait_days,
       CASE WHEN order_day > parked_on THEN 'order' WHEN customer_day > parked_on THEN 'customer'
            ELSE 'product' END AS waits_for
FROM arrivals
WHERE greatest(order_day, customer_day, product_day) > parked_on
