-- uses: valid_lines
SELECT fields[1] AS id, line, line_id FROM valid_lines
