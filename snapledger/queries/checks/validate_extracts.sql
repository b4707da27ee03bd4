-- uses: checked_lines
SELECT line_id, extract_date, reasons IS NULL AS good, coalesce(line || ',error,' || reasons, line) AS written
FROM checked_lines
