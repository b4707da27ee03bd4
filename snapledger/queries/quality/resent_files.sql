WITH files AS (
    SELECT extract_date, sender, file_name, count(*) AS n_lines, min(line_id) AS first_line_id,
           list(line ORDER BY line) AS lines
    FROM product_lines GROUP BY ALL
)
SELECT extract_date, sender, file_name, n_lines,
       first_value(extract_date) OVER copies AS original_date, first_value(file_name) OVER copies AS original_file
FROM files
WINDOW copies AS (PARTITION BY lines ORDER BY first_line_id)
QUALIFY row_number() OVER copies > 1
