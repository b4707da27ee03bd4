-- uses: valid_lines
SELECT line || ',' || extract_date || '_00:00:00,9999-12-31 23:59:59,I' AS line
FROM valid_lines
