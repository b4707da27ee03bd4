-- uses: split_lines
SELECT l.*, s.fields
FROM feed_lines l JOIN split_lines s ON s.source = 'feed' AND s.line_id = l.line_id
