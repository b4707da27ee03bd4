-- uses: valid_lines snapshots
SELECT extract_date, id, line_id, prod, descr, price, n_lines, n_variants
FROM snapshots
JOIN (
    SELECT extract_date, id, count(*) AS n_lines, count(DISTINCT (prod, descr, price)) AS n_variants
    FROM valid_lines GROUP BY ALL
) USING (extract_date, id)
