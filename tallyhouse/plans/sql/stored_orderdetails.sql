-- Each detail as left by the last load that knew its order and product.
-- uses: staged_orderdetails, stored_orders, stored_products
SELECT *, load_no > first_load AS updated
FROM (
    SELECT staged.*,
        min(staged.load_no) OVER loads AS first_load
    FROM staged_orderdetails AS staged
    SEMI JOIN stored_orders AS orders
        ON orders.ordernumber = staged.ordernumber AND orders.first_load <= staged.load_no
    SEMI JOIN stored_products AS products
        ON products.productcode = staged.productcode AND products.first_load <= staged.load_no
    WINDOW loads AS (PARTITION BY staged.ordernumber, staged.productcode ORDER BY staged.load_no)
    QUALIFY lead(staged.load_no) OVER loads IS NULL
)
