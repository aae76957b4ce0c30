-- Each data record of a stageable file with its typed fields. A layout has a letter per field:
-- integer, string, money, date or timestamp.
WITH layouts(table_name, layout) AS (
    VALUES ('customers', 'issssssssssimtt'), ('orders', 'idddsittd'), ('payments', 'isdmtt')
), records AS (
    SELECT *, try_cast(split_part(object_key, '/', 2) AS DATE) AS batch_date,
           regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS parts
    FROM landing_records
    JOIN layouts ON table_name = split_part(object_key, '/', 1)
    WHERE record_no <> 1 AND year(batch_date) BETWEEN 1 AND 9999
      AND object_key = table_name || '/' || batch_date || '/' || table_name || '.csv'
), cells AS (
    SELECT record_id, place, layout[place] AS kind,
           nullif(if(part LIKE '"%', replace(part[2:-2], '""', '"'), part), '') AS s,
           if(s SIMILAR TO '-?[0-9]+', try_cast(s AS BIGINT), NULL) AS i,
           if(s SIMILAR TO '-?[0-9]{1,10}(\.[0-9]{1,2})?',
              try_cast(s AS DECIMAL(12, 2)), NULL) AS m,
           if(s SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
              AND s >= '0001', try_cast(s AS TIMESTAMP), NULL) AS t,
           CASE WHEN s SIMILAR TO '\d{4}-\d\d-\d\d' AND s >= '0001' THEN try_cast(s AS DATE)
                WHEN s SIMILAR TO '\d\d/\d\d/\d{4}' AND s[7:] >= '0001'
                    THEN try_strptime(s, '%m/%d/%Y')
                ELSE t END::DATE AS d
    FROM (
        SELECT record_id, layout, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
        FROM records
    )
), typed AS (
    SELECT record_id, list(cells ORDER BY place) AS fields,
           bool_and(s IS NULL OR CASE kind WHEN 'i' THEN i IS NOT NULL WHEN 'm' THEN m IS NOT NULL
                                           WHEN 'd' THEN d IS NOT NULL WHEN 't' THEN t IS NOT NULL
                                           ELSE true END) AS all_fit
    FROM cells
    GROUP BY record_id
)
SELECT record_id, object_key, record_no, table_name, batch_date,
       (all_fit AND len(parts) = len(layout) AND array_to_string(parts, ',') = record_text)
           IS NOT TRUE AS is_bad,
       if(is_bad, NULL, fields) AS fields
FROM records
LEFT JOIN typed USING (record_id)
