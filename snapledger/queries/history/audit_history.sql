WITH placed AS (
    SELECT *, max(valid_to) OVER (life ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered_until,
           lead(version_id) OVER life AS next_version
    FROM product_history WHERE valid_from < valid_to
    WINDOW life AS (PARTITION BY id ORDER BY valid_from, version_id)
)
SELECT version_id, 'empty' AS fault, id FROM product_history WHERE valid_to = valid_from
UNION ALL SELECT version_id, 'reversed', id FROM product_history WHERE valid_to < valid_from
UNION ALL SELECT version_id, 'overlap', id FROM placed WHERE valid_from < covered_until
UNION ALL SELECT version_id, 'gap', id FROM placed WHERE valid_from > covered_until
UNION ALL SELECT version_id, 'extra_open', id FROM placed
          WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59' AND next_version IS NOT NULL
