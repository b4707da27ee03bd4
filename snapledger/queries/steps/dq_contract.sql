-- uses: checked_lines
SELECT line_id, coalesce(string_split(replace(reasons, 'price-double', 'price-decimal'), '|'), []) AS errors
FROM checked_lines
