WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, is_item, id,
           regexp_extract_all(
               translate(coalesce(text, ''),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents
          UNION ALL SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i:i + 9], ' ')
                   FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS phrase
    FROM worded WHERE is_item AND len(words) > 0
), runs AS (
    SELECT row_no, width, unnest(generate_series(1, len(words) - width + 1)) AS first,
           unnest([array_to_string(words[i:i + width - 1], ' ')
                   FOR i IN generate_series(1, len(words) - width + 1)]) AS phrase
    FROM worded, (SELECT DISTINCT width FROM windows) WHERE NOT is_item
), hits AS (
    SELECT row_no, count(DISTINCT place) AS hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM (SELECT row_no, item_id, unnest(range(first, first + width)) AS place
          FROM runs JOIN windows USING (width, phrase))
    GROUP BY row_no
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hit IS NOT NULL AS contaminated
FROM worded LEFT JOIN hits USING (row_no)
WHERE NOT is_item
