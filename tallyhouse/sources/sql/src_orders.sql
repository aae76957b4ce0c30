-- The orders after their way through CSV, on which empty text becomes null.
SELECT * REPLACE (
    nullif(status, '') AS status
) FROM main.src_orders
