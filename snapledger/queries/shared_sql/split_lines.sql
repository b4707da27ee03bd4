-- The lines of the three text tables, split at every comma, without trailing empty fields.
SELECT source, line_id,
       CASE WHEN line <> '' AND rtrim(line, ',') = '' THEN []
            ELSE string_split(rtrim(line, ','), ',') END AS fields
FROM (
    SELECT 'product' AS source, line_id, line FROM product_lines
    UNION ALL SELECT 'run', line_id, line FROM run_lines
    UNION ALL SELECT 'feed', line_id, line FROM feed_lines
)
