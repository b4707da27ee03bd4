-- uses: snapshots newest_run spellings
WITH previous AS (
    SELECT TRY_CAST(fields[1] AS INTEGER) AS id,
           {'prod': fields[2], 'descr': fields[3], 'price': TRY_CAST(fields[4] AS DOUBLE)} AS vals
    FROM newest_run
    WHERE live
      AND fields[1] IN (SELECT field FROM spellings WHERE is_int)
      AND fields[4] IN (SELECT field FROM spellings WHERE is_number)
), pairs AS (
    SELECT id, previous.vals AS was, incoming.vals AS now,
           (SELECT min(extract_date) || ' 00:00:00' FROM product_lines) AS run_time
    FROM previous FULL JOIN (FROM snapshots WHERE date_no = 1) incoming USING (id)
)
SELECT id, unnest(coalesce(now, was)), run_time AS valid_from, '9999-12-31 23:59:59' AS valid_to,
       CASE WHEN was IS NULL THEN 'I' WHEN now IS NULL THEN 'D' ELSE 'U' END AS op
FROM pairs
UNION ALL
SELECT id, unnest(was), run_time, run_time, 'U' FROM pairs WHERE was IS NOT NULL
