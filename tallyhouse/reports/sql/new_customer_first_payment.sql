-- The first day with a payment from the sign-up on.
-- uses: current_customers
WITH firsts AS (
    SELECT accounts.customernumber, accounts.create_timestamp::DATE AS created_date,
           paymentdate, amount
    FROM current_customers AS accounts
    LEFT JOIN (SELECT * FROM src_payments WHERE update_timestamp IS NOT NULL AND amount > 0) AS paid
        ON paid.customernumber = accounts.customernumber
        AND paymentdate >= accounts.create_timestamp::DATE
    WHERE accounts.create_timestamp IS NOT NULL
    QUALIFY rank() OVER (PARTITION BY accounts.customernumber ORDER BY paymentdate) = 1
)
SELECT customernumber, created_date, paymentdate AS first_payment_date,
       (paymentdate - created_date)::INTEGER AS days_to_payment,
       sum(amount)::DECIMAL(18, 2) AS first_day_amount,
       if(paymentdate = created_date, 1, 0) AS paid_first_day,
       if(last_day(paymentdate) = last_day(created_date), 1, 0) AS paid_first_month
FROM firsts
GROUP BY ALL
