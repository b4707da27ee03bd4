-- uses: valid_rows
-- An id that was repeated in the first run keeps that many live rows until it first goes missing.
WITH days AS (
    SELECT extract_date, extract_date || ' 00:00:00' AS run_time, row_number() OVER (ORDER BY extract_date) AS run_no
    FROM (SELECT DISTINCT extract_date FROM product_rows)
), loaded AS (
    SELECT run_no, id, {'prod': prod, 'descr': descr, 'price': price} AS vals
    FROM valid_rows JOIN days USING (extract_date)
    WHERE is_first OR run_no = 1
), carried AS (
    SELECT run_no + 1 AS run_no, id, vals,
           CASE WHEN run_no > 1 AND dense_rank() OVER (PARTITION BY id ORDER BY run_no) = run_no
                THEN count(*) FILTER (run_no = 1) OVER (PARTITION BY id) ELSE 1 END AS n_copies
    FROM loaded
), pairs AS (
    SELECT id, old.vals AS was, new.vals AS now, run_time
    FROM (SELECT *, unnest(range(n_copies)) FROM carried) old
    FULL JOIN loaded new USING (run_no, id)
    JOIN days USING (run_no)
)
SELECT id, unnest(coalesce(now, was)), run_time AS valid_from, '9999-12-31 23:59:59' AS valid_to,
       CASE WHEN was IS NULL THEN 'I' WHEN now IS NULL THEN 'D' ELSE 'U' END AS op
FROM pairs
UNION ALL
SELECT id, unnest(was), run_time, run_time, 'U' FROM pairs WHERE was IS NOT NULL
