-- uses: newest_run
SELECT line_id, folder, fields[1] AS id, fields[2] AS prod, fields[3] AS descr, fields[4] AS price,
       replace(fields[-3], '_', ' ') AS valid_from, replace(fields[-2], '_', ' ') AS valid_to, op, live
FROM newest_run
WHERE whole
