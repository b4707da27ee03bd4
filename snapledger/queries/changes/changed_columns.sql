-- uses: checked_feeds declared_columns
WITH steps AS (
    SELECT feed, extract_date, lag(extract_date) OVER (PARTITION BY feed ORDER BY extract_date) AS date_before
    FROM (SELECT DISTINCT feed, extract_date FROM feed_lines)
), kept AS (
    SELECT feed, extract_date, array_to_string(key_fields, ',') AS key_text, arg_min(fields, line_id) AS fields
    FROM checked_feeds WHERE len(errors) = 0 AND key_fields IS NOT NULL GROUP BY ALL
)
SELECT new.feed, new.extract_date, new.key_text, c.col_name,
       old.fields[c.field_no] AS old_field, new.fields[c.field_no] AS new_field
FROM kept new
JOIN steps ON steps.feed = new.feed AND steps.extract_date = new.extract_date
JOIN kept old ON old.feed = new.feed AND old.key_text = new.key_text AND old.extract_date = steps.date_before
JOIN declared_columns c ON c.feed = new.feed AND NOT c.is_key
WHERE old_field <> new_field
