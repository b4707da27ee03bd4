-- The dates of the product extracts, each with its neighbours.
SELECT extract_date,
       row_number() OVER (ORDER BY extract_date) AS date_no,
       lag(extract_date) OVER (ORDER BY extract_date) AS date_before,
       lead(extract_date) OVER (ORDER BY extract_date) AS date_after
FROM (SELECT DISTINCT extract_date FROM product_lines)
