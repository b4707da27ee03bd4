-- uses: valid_lines dates
-- An id that was repeated in the first run keeps that many live rows until it first goes missing.
WITH loaded AS (
    SELECT date_no, fields[1] AS id_text, line
    FROM valid_lines JOIN dates USING (extract_date)
    QUALIFY line_id = min(line_id) OVER (PARTITION BY date_no, fields[1]) OR date_no = 1
), carried AS (
    SELECT date_no + 1 AS date_no, id_text, rtrim(line, ',') AS line,
           CASE WHEN date_no > 1 AND dense_rank() OVER (PARTITION BY id_text ORDER BY date_no) = date_no
                THEN count(*) FILTER (date_no = 1) OVER (PARTITION BY id_text) ELSE 1 END AS n_copies
    FROM loaded
), pairs AS (
    SELECT old.line AS old_line, new.line AS new_line, extract_date || '_00:00:00' AS run_time
    FROM (SELECT *, unnest(range(n_copies)) FROM carried) old
    FULL JOIN loaded new USING (date_no, id_text)
    JOIN dates USING (date_no)
)
SELECT coalesce(new_line, old_line) AS payload, run_time AS valid_from, '9999-12-31 23:59:59' AS valid_to,
       CASE WHEN old_line IS NULL THEN 'I' WHEN new_line IS NULL THEN 'D' ELSE 'U' END AS op
FROM pairs
UNION ALL
SELECT old_line, run_time, run_time, 'U' FROM pairs WHERE old_line IS NOT NULL
