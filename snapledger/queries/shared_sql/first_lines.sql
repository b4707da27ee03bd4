-- uses: valid_lines
-- The earliest extract's first valid line for each id text.
SELECT fields[1] AS id_text, arg_min(line, line_id) AS line
FROM valid_lines
WHERE extract_date = (SELECT min(extract_date) FROM product_lines)
GROUP BY ALL
