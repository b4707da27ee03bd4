-- uses: row_changelog
SELECT * EXCLUDE (kind) FROM row_changelog
