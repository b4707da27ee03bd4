-- uses: first_lines newest_run
WITH pairs AS (
    SELECT old.payload AS old_line, new.line AS new_line,
           (SELECT min(extract_date) || '_00:00:00' FROM product_lines) AS run_time
    FROM (FROM newest_run WHERE len(fields) >= 4) old
    FULL JOIN first_lines new ON new.id_text = old.fields[1]
)
SELECT coalesce(new_line, old_line) AS payload, run_time AS valid_from, '9999-12-31 23:59:59' AS valid_to,
       CASE WHEN old_line IS NULL THEN 'I' WHEN new_line IS NULL THEN 'D' ELSE 'U' END AS op
FROM pairs
UNION ALL
SELECT old_line, run_time, run_time, 'U' FROM pairs WHERE old_line IS NOT NULL
