-- uses: valid_lines
SELECT line FROM valid_lines
