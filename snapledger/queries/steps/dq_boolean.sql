-- uses: column_failures
SELECT * EXCLUDE (type_name) FROM column_failures WHERE type_name = 'boolean'
