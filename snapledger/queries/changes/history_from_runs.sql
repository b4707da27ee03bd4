-- uses: runs result_lines
WITH numbered AS (
    SELECT *, row_number() OVER (ORDER BY folder) AS run_no,
           lead(run_time, 1, TIMESTAMP '9999-12-31 23:59:59') OVER (ORDER BY folder) AS next_time
    FROM runs
), states AS (
    SELECT run_no, run_time, next_time, fields[1] AS id, arg_min(payload, line_id) AS payload
    FROM result_lines JOIN numbered USING (folder) WHERE live GROUP BY ALL
)
SELECT id, min(run_time)::VARCHAR AS valid_from, max(next_time)::VARCHAR AS valid_to, payload, count(*) AS n_runs
FROM (SELECT *, run_no - row_number() OVER (PARTITION BY id, payload ORDER BY run_no) AS series FROM states)
GROUP BY id, payload, series
