-- uses: usable_changes
WITH survivors AS (
    SELECT * FROM (
        SELECT 'stored' AS origin, version_id AS origin_id, id, prod, descr, price, valid_from AS since, op
        FROM product_history WHERE id IN (SELECT id FROM usable_changes)
        UNION ALL SELECT 'change', change_id, id, prod, descr, price, effective_at, op FROM usable_changes
    )
    QUALIFY row_number() OVER (PARTITION BY id, since ORDER BY origin = 'change' DESC, origin_id DESC) = 1
)
SELECT origin, origin_id, id, prod, descr, price, since::VARCHAR AS valid_from,
       lead(since::VARCHAR, 1, '9999-12-31 23:59:59') OVER (PARTITION BY id ORDER BY since) AS valid_to, op
FROM survivors
UNION ALL
SELECT 'stored', version_id, id, prod, descr, price, valid_from::VARCHAR, valid_to::VARCHAR, op
FROM product_history WHERE id NOT IN (SELECT id FROM usable_changes)
