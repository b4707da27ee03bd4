-- uses: split_lines
-- Every line of an earlier run, with its audit fields.
SELECT *, whole AND fields[-2] = '9999-12-31 23:59:59' AND op <> 'D' AS live
FROM (
    SELECT l.*, fields, array_to_string(fields[1:4], ',') AS payload, fields[-1] AS op,
           coalesce(
               len(fields) >= 7 AND fields[-1] IN ('I', 'U', 'D')
               AND strftime(try_strptime(fields[-3], '%Y-%m-%d_%H:%M:%S'), '%Y-%m-%d_%H:%M:%S') = fields[-3]
               AND fields[-2] IN ('9999-12-31 23:59:59',
                   strftime(try_strptime(fields[-2], '%Y-%m-%d_%H:%M:%S'), '%Y-%m-%d_%H:%M:%S')),
               false) AS whole
    FROM run_lines l JOIN split_lines s ON s.source = 'run' AND s.line_id = l.line_id
)
