SELECT as_of, id, version_id, prod, descr, price
FROM product_history
JOIN (SELECT unnest(['2024-04-01', '2024-07-01', '2024-10-01', '2025-01-01'])::DATE AS as_of)
    ON valid_from <= as_of AND as_of < valid_to
QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY valid_from DESC, version_id DESC) = 1 AND op <> 'D'
