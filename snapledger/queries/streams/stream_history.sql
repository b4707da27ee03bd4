-- uses: usable_changes
WITH deciding AS (
    SELECT * FROM usable_changes QUALIFY change_id = max(change_id) OVER (PARTITION BY id, effective_at)
), starting AS (
    SELECT * FROM deciding
    WINDOW life AS (PARTITION BY id ORDER BY effective_at)
    QUALIFY (op = 'D') IS DISTINCT FROM (lag(op) OVER life = 'D')
         OR (op <> 'D' AND (prod, descr, price) IS DISTINCT FROM lag((prod, descr, price)) OVER life)
)
SELECT change_id, id, prod, descr, price, effective_at::VARCHAR AS valid_from,
       lead(effective_at::VARCHAR, 1, '9999-12-31 23:59:59') OVER (PARTITION BY id ORDER BY effective_at) AS valid_to, op
FROM starting
