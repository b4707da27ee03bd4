-- uses: row_pairs
WITH stamped AS (
    SELECT *, (SELECT max(extract_date) || ' 00:00:00' FROM product_rows) AS run_time,
           CASE WHEN old_prod IS NULL THEN 'I' WHEN new_prod IS NULL THEN 'D' ELSE 'U' END AS kind
    FROM row_pairs
)
SELECT kind, id, coalesce(new_prod, old_prod) AS prod, coalesce(new_descr, old_descr) AS descr,
       coalesce(new_price, old_price) AS price,
       run_time AS valid_from, '9999-12-31 23:59:59' AS valid_to, kind AS op
FROM stamped
UNION ALL
SELECT kind, id, old_prod, old_descr, old_price, run_time, run_time, 'U' FROM stamped WHERE kind <> 'I'
