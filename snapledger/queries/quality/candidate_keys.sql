-- uses: checked_feeds declared_columns
SELECT feed, a.col_name AS first_col, b.col_name AS second_col, count(*) AS n_records,
       count(DISTINCT (extract_date, fields[a.field_no], fields[b.field_no])) AS n_keys,
       n_records = n_keys AS is_unique
FROM (SELECT DISTINCT feed, extract_date, fields FROM checked_feeds WHERE len(errors) = 0)
JOIN declared_columns a USING (feed)
JOIN declared_columns b USING (feed)
WHERE a.field_no <= b.field_no
GROUP BY feed, first_col, second_col
