-- uses: checked_lines change_rows
WITH lines AS (
    SELECT extract_date, count(*) AS n_lines, count(reasons) AS n_rejected,
           count(DISTINCT id) FILTER (reasons IS NULL) AS n_kept
    FROM checked_lines GROUP BY ALL
)
SELECT extract_date, n_lines, n_rejected, n_lines - n_rejected - n_kept AS n_dropped, n_kept,
       count(*) FILTER (op = 'I') AS n_inserted, count(*) FILTER (op = 'U') AS n_changed,
       n_kept - count(*) FILTER (op <> 'D') AS n_unchanged, count(*) FILTER (op = 'D') AS n_deleted
FROM lines LEFT JOIN change_rows USING (extract_date)
GROUP BY extract_date, n_lines, n_rejected, n_kept
