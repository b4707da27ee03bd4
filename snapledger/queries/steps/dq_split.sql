-- uses: checked_lines
SELECT extract_date, sender, file_name, count(*) - count(reasons) AS n_good, count(reasons) AS n_bad
FROM checked_lines GROUP BY ALL
