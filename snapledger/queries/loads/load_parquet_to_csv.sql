-- uses: valid_rows
SELECT id, prod, descr, price,
       extract_date || '_00:00:00' AS valid_from, '9999-12-31 23:59:59' AS valid_to, 'I' AS op
FROM valid_rows
WHERE extract_date = (SELECT min(extract_date) FROM product_rows)
  AND NOT regexp_matches(prod || descr, '[,\r\n]')
