-- uses: result_lines
SELECT line_id, folder, payload FROM result_lines WHERE len(fields) >= 4
