-- uses: dates
WITH delivered AS (
    SELECT extract_date, sender, count(DISTINCT file_name) AS files, count(*) AS lines,
           min(arrived_at) AS first_arrived_at
    FROM product_lines GROUP BY ALL
), expected AS (
    SELECT sender, median(lines) AS usual_lines, unnest((SELECT list(extract_date) FROM dates)) AS extract_date
    FROM delivered GROUP BY sender
)
SELECT extract_date, sender, coalesce(files, 0) AS n_files, coalesce(lines, 0) AS n_lines, first_arrived_at, usual_lines,
       CASE WHEN lines IS NULL THEN 'missing' WHEN first_arrived_at::DATE > extract_date THEN 'late'
            WHEN lines < 0.75 * usual_lines THEN 'short' ELSE 'ok' END AS status
FROM expected LEFT JOIN delivered USING (extract_date, sender)
