WITH listed AS (
    SELECT as_of, id, prod, descr, price
    FROM product_history
    JOIN (SELECT unnest(['2024-07-01', '2025-01-01'])::DATE AS as_of) ON valid_from <= as_of AND as_of < valid_to
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY valid_from DESC, version_id DESC) = 1 AND op <> 'D'
)
SELECT id, CASE WHEN old.as_of IS NULL THEN 'I' WHEN new.as_of IS NULL THEN 'D' ELSE 'U' END AS op,
       old.prod AS old_prod, old.descr AS old_descr, old.price AS old_price,
       new.prod AS new_prod, new.descr AS new_descr, new.price AS new_price
FROM (FROM listed WHERE as_of = '2024-07-01') old FULL JOIN (FROM listed WHERE as_of = '2025-01-01') new USING (id)
WHERE op <> 'U' OR (old.prod, old.descr, old.price) IS DISTINCT FROM (new.prod, new.descr, new.price)
