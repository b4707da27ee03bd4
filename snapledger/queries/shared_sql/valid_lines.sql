-- uses: checked_lines
SELECT *, fields[2] AS prod, fields[3] AS descr, TRY_CAST(fields[4] AS DOUBLE) AS price
FROM checked_lines
WHERE reasons IS NULL
