-- The stamped versions of products, numbered per key from the newest. Nulls sort last.
SELECT *, row_number() OVER (
        PARTITION BY productcode
        ORDER BY update_timestamp DESC, productname DESC, productscale DESC, productvendor DESC,
                 quantityinstock DESC, buyprice DESC, msrp DESC, productline DESC,
                 create_timestamp DESC
    ) AS staleness
FROM src_products
WHERE update_timestamp IS NOT NULL
