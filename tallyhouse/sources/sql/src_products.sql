-- The products after their way through CSV, on which empty text becomes null.
SELECT * REPLACE (
    nullif(productname, '') AS productname,
    nullif(productscale, '') AS productscale,
    nullif(productvendor, '') AS productvendor,
    nullif(productline, '') AS productline
) FROM main.src_products
