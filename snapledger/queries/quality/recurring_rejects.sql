-- uses: checked_lines dates
WITH blocked AS (
    SELECT id, extract_date, date_no, count(*) AS n_lines
    FROM checked_lines JOIN dates USING (extract_date)
    WHERE id IS NOT NULL
    GROUP BY ALL HAVING count(reasons) = count(*)
)
SELECT id, min(extract_date) AS first_date, max(extract_date) AS last_date, count(*) AS n_dates,
       sum(n_lines)::BIGINT AS n_lines
FROM (SELECT *, date_no - row_number() OVER (PARTITION BY id ORDER BY date_no) AS streak FROM blocked)
GROUP BY id, streak HAVING count(*) >= 3
