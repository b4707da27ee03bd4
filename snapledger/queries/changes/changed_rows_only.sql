-- uses: change_rows
SELECT * FROM change_rows
