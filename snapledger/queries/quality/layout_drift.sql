-- uses: checked_lines
WITH widths AS (
    SELECT extract_date, sender, file_name, len(fields)::INTEGER AS n_fields, count(*) AS n_with_width
    FROM checked_lines GROUP BY extract_date, sender, file_name, n_fields
    QUALIFY row_number() OVER (PARTITION BY extract_date, sender, file_name ORDER BY n_with_width DESC, n_fields) = 1
), files AS (
    SELECT extract_date, sender, file_name, count(*) AS n_lines,
           [sum(len(string_split(line, ','))), sum(len(string_split(line, ';'))),
            sum(len(string_split(line, chr(9)))), sum(len(string_split(line, '|')))] AS marks
    FROM product_lines GROUP BY ALL
)
SELECT extract_date, sender, file_name, n_lines, n_fields, n_with_width / n_lines AS share,
       ['comma', 'semicolon', 'tab', 'bar'][list_position(marks, list_max(marks))] AS separator,
       n_fields <> 4 OR separator <> 'comma' AS drifted
FROM files JOIN widths USING (extract_date, sender, file_name)
