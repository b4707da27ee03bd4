-- uses: valid_lines
SELECT id, prod, descr, price FROM valid_lines
