-- uses: row_pairs
SELECT * FROM row_pairs
