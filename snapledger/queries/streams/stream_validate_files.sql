-- uses: checked_lines valid_lines
SELECT line_id, l.file_name, l.reasons, good.id, good.prod, good.descr, good.price
FROM checked_lines l LEFT JOIN valid_lines good USING (line_id)
