-- Every day of every customer, from each vantage. Only a lone activity may be negative or null.
-- uses: seen_lines, seen_customers, staged_payments, stored_payments
WITH seen_payments AS (
    SELECT 'eve' AS vantage, * FROM stored_payments WHERE load_no = 1
    UNION ALL BY NAME SELECT 'now' AS vantage, * FROM staged_payments
    UNION ALL BY NAME SELECT 'warehouse' AS vantage, * FROM stored_payments
), placed AS (
    SELECT vantage, customernumber, orderdate AS summary_date, true AS occurs,
           count(DISTINCT ordernumber) AS orders, sum(charged) AS amount, sum(cost) AS cost,
           sum(listed) AS listed, count(DISTINCT productcode) AS products, sum(units) AS units
    FROM seen_lines GROUP BY ALL
), voided AS (
    SELECT vantage, customernumber, cancelleddate AS summary_date, true AS occurs,
           count(DISTINCT ordernumber) AS orders, sum(charged) AS amount
    FROM seen_lines GROUP BY ALL
), sent AS (
    SELECT vantage, customernumber, shippeddate AS summary_date, true AS occurs,
           count(DISTINCT ordernumber) AS orders, sum(charged) AS amount
    FROM seen_lines WHERE status = 'Shipped' GROUP BY ALL
), paid AS (
    SELECT vantage, customernumber, paymentdate AS summary_date, true AS occurs,
           sum(amount) AS amount
    FROM seen_payments SEMI JOIN seen_customers USING (vantage, customernumber) GROUP BY ALL
), joined AS (
    SELECT vantage, customernumber, create_timestamp::DATE AS summary_date, true AS occurs
    FROM seen_customers
)
SELECT vantage, summary_date, customernumber,
       list_count([placed.occurs, voided.occurs, sent.occurs, paid.occurs, joined.occurs]) = 1
           AS is_alone,
       coalesce(placed.orders, 0) AS order_count,
       (placed.occurs IS NOT NULL)::INTEGER AS order_apd,
       if(is_alone AND placed.occurs, placed.amount, greatest(placed.amount, 0))::DECIMAL(18, 2)
           AS order_amount,
       if(is_alone AND placed.occurs, placed.cost, greatest(placed.cost, 0))::DECIMAL(18, 2)
           AS order_cost_amount,
       if(is_alone AND placed.occurs, placed.listed, greatest(placed.listed, 0))::DECIMAL(18, 2)
           AS order_mrp_amount,
       coalesce(placed.products, 0) AS products_ordered_qty,
       if(is_alone AND placed.occurs, placed.units, greatest(placed.units, 0))::BIGINT
           AS products_items_qty,
       coalesce(voided.orders, 0) AS cancelled_order_count,
       if(is_alone AND voided.occurs, voided.amount, greatest(voided.amount, 0))::DECIMAL(18, 2)
           AS cancelled_order_amount,
       (voided.occurs IS NOT NULL)::INTEGER AS cancelled_order_apd,
       coalesce(sent.orders, 0) AS shipped_order_count,
       if(is_alone AND sent.occurs, sent.amount, greatest(sent.amount, 0))::DECIMAL(18, 2)
           AS shipped_order_amount,
       (sent.occurs IS NOT NULL)::INTEGER AS shipped_order_apd,
       (paid.occurs IS NOT NULL)::INTEGER AS payment_apd,
       if(is_alone AND paid.occurs, paid.amount, greatest(paid.amount, 0))::DECIMAL(18, 2)
           AS payment_amount,
       (joined.occurs IS NOT NULL)::INTEGER AS new_customer_apd,
       0 AS new_customer_paid_apd
FROM placed
FULL JOIN voided USING (vantage, customernumber, summary_date)
FULL JOIN sent USING (vantage, customernumber, summary_date)
FULL JOIN paid USING (vantage, customernumber, summary_date)
FULL JOIN joined USING (vantage, customernumber, summary_date)
WHERE summary_date IS NOT NULL
