WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), placed AS (
    SELECT * EXCLUDE (words), unnest(words) AS word, generate_subscripts(words, 1) AS place,
           least(len(words), 10) AS width
    FROM worded
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM placed
), windows AS (
    SELECT id AS item_id, width, run FROM runs WHERE kind = 'item' AND len(run) = width
), hits AS (
    SELECT row_no, item_id::VARCHAR AS item_id, unnest(range(place, place + windows.width)) AS hit
    FROM runs, (SELECT DISTINCT width FROM windows) widths, windows
    WHERE kind = 'document' AND runs.run[1:widths.width] = windows.run
)
SELECT any_value(id) AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
       count(DISTINCT item_id) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256,
       n_hit > 0 AS contaminated
FROM worded LEFT JOIN hits USING (row_no) WHERE kind = 'document' GROUP BY row_no
