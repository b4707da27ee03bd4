-- uses: feed_fields feed_cells
-- Every line of a declared feed, with its errors and its key fields.
SELECT l.*, c.key_fields,
       CASE WHEN c.line_id IS NULL THEN ['NO_COLUMN-column count doesnt match']
            ELSE coalesce(c.errors, []) END AS errors
FROM feed_fields l
LEFT JOIN (
    SELECT line_id,
           list(col_name || '-' || if(pattern IS NULL, col_type, 'date') || ' DataTypeError' ORDER BY field_no)
               FILTER (NOT ok) AS errors,
           list(field ORDER BY field_no) FILTER (is_key) AS key_fields
    FROM feed_cells GROUP BY line_id
) c ON c.line_id = l.line_id
WHERE l.feed IN (SELECT feed FROM feed_columns)
