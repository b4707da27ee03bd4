-- uses: change_rows
SELECT id, row_number() OVER life::INTEGER AS version_no, prod, descr, price, extract_date || ' 00:00:00' AS valid_from,
       coalesce(lead(extract_date) OVER life || ' 00:00:00', '9999-12-31 23:59:59') AS valid_to, op
FROM change_rows
WINDOW life AS (PARTITION BY id ORDER BY extract_date)
