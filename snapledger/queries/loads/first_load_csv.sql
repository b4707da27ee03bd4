-- uses: valid_lines
SELECT strftime(extract_date, '%Y_%m_%d_00_00_00') AS run_name,
       line || ',' || extract_date || '_00:00:00,9999-12-31 23:59:59,I' AS line
FROM valid_lines
WHERE extract_date = (SELECT min(extract_date) FROM product_lines)
