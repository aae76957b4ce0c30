-- The products that share at least three orders, by brute force.
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY productcode) AS baskets
    FROM (
        SELECT DISTINCT ordernumber, productcode
        FROM src_orderdetails WHERE update_timestamp IS NOT NULL
    )
)
SELECT a.productcode AS product_a, b.productcode AS product_b, count(*) AS orders_both,
       a.baskets AS orders_a, b.baskets AS orders_b,
       count(*) * (SELECT count(DISTINCT ordernumber) FROM members) / (a.baskets * b.baskets)
           AS lift
FROM members AS a
JOIN members AS b ON a.ordernumber = b.ordernumber AND a.productcode < b.productcode
GROUP BY a.productcode, b.productcode, a.baskets, b.baskets
HAVING count(*) >= 3
