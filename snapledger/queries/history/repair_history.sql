SELECT version_id, id, prod, descr, price, valid_from::VARCHAR AS valid_from, next_start::VARCHAR AS valid_to, op,
       next_start <> stored_end AS mended
FROM (
    SELECT *, valid_to AS stored_end,
           lead(valid_from, 1, TIMESTAMP '9999-12-31 23:59:59') OVER (PARTITION BY id ORDER BY valid_from) AS next_start
    FROM (FROM product_history QUALIFY version_id = max(version_id) OVER (PARTITION BY id, valid_from))
)
