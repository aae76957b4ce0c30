-- What each column of each stage table receives.
-- uses: ingest_offices, ingest_employees, ingest_customers, ingest_payments, ingest_orders
-- uses: ingest_productlines, ingest_products, ingest_orderdetails
WITH profiles AS (
    SELECT 'offices' AS table_name, * FROM (UNPIVOT (
        SELECT {rows: count(*), filled: count(COLUMNS(*)), kind: typeof(min(COLUMNS(*))),
                length: sum(length(COLUMNS(*)::VARCHAR))}
        FROM ingest_offices) ON COLUMNS(*))
    UNION ALL
    SELECT 'employees' AS table_name, * FROM (UNPIVOT (
        SELECT {rows: count(*), filled: count(COLUMNS(*)), kind: typeof(min(COLUMNS(*))),
                length: sum(length(COLUMNS(*)::VARCHAR))}
        FROM ingest_employees) ON COLUMNS(*))
    UNION ALL
    SELECT 'customers' AS table_name, * FROM (UNPIVOT (
        SELECT {rows: count(*), filled: count(COLUMNS(*)), kind: typeof(min(COLUMNS(*))),
                length: sum(length(COLUMNS(*)::VARCHAR))}
        FROM ingest_customers) ON COLUMNS(*))
    UNION ALL
    SELECT 'payments' AS table_name, * FROM (UNPIVOT (
        SELECT {rows: count(*), filled: count(COLUMNS(*)), kind: typeof(min(COLUMNS(*))),
                length: sum(length(COLUMNS(*)::VARCHAR))}
        FROM ingest_payments) ON COLUMNS(*))
    UNION ALL
    SELECT 'orders' AS table_name, * FROM (UNPIVOT (
        SELECT {rows: count(*), filled: count(COLUMNS(*)), kind: typeof(min(COLUMNS(*))),
                length: sum(length(COLUMNS(*)::VARCHAR))}
        FROM ingest_orders) ON COLUMNS(*))
    UNION ALL
    SELECT 'productlines' AS table_name, * FROM (UNPIVOT (
        SELECT {rows: count(*), filled: count(COLUMNS(*)), kind: typeof(min(COLUMNS(*))),
                length: sum(length(COLUMNS(*)::VARCHAR))}
        FROM ingest_productlines) ON COLUMNS(*))
    UNION ALL
    SELECT 'products' AS table_name, * FROM (UNPIVOT (
        SELECT {rows: count(*), filled: count(COLUMNS(*)), kind: typeof(min(COLUMNS(*))),
                length: sum(length(COLUMNS(*)::VARCHAR))}
        FROM ingest_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'orderdetails' AS table_name, * FROM (UNPIVOT (
        SELECT {rows: count(*), filled: count(COLUMNS(*)), kind: typeof(min(COLUMNS(*))),
                length: sum(length(COLUMNS(*)::VARCHAR))}
        FROM ingest_orderdetails) ON COLUMNS(*))
)
SELECT table_name, name AS column_name, value.rows AS row_count, value.filled AS filled_count,
       CASE value.kind WHEN 'VARCHAR' THEN coalesce(value.length, 0) END::BIGINT AS text_length
FROM profiles
