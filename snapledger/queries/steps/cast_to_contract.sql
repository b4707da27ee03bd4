-- uses: valid_lines
SELECT line_id, id, prod, descr, price FROM valid_lines
