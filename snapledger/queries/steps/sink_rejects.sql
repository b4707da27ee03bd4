-- uses: checked_lines
SELECT line || ',error,' || reasons AS line FROM checked_lines WHERE reasons IS NOT NULL
