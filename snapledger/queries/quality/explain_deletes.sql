-- uses: change_rows snapshots checked_lines valid_lines
SELECT gone.extract_date, gone.id, old.sender,
       CASE WHEN bad.line_id IS NOT NULL THEN 'rejected'
            WHEN working.sender IS NULL THEN 'sender_failed' ELSE 'removed' END AS cause,
       bad.line_id AS reject_line_id
FROM change_rows gone
JOIN snapshots old ON old.id = gone.id AND old.date_after = gone.extract_date
LEFT JOIN (SELECT extract_date, id, min(line_id) AS line_id FROM checked_lines WHERE reasons IS NOT NULL GROUP BY ALL) bad
    ON bad.id = gone.id AND bad.extract_date = gone.extract_date
LEFT JOIN (SELECT DISTINCT extract_date, sender FROM valid_lines) working
    ON working.sender = old.sender AND working.extract_date = gone.extract_date
WHERE gone.op = 'D'
