SELECT version_id, id, prod, descr, price, valid_from::VARCHAR AS valid_from,
       if(h.valid_to > TIMESTAMP '2025-02-01', '9999-12-31 23:59:59', h.valid_to::VARCHAR) AS valid_to, op,
       h.valid_to > TIMESTAMP '2025-02-01' AND h.valid_to <> TIMESTAMP '9999-12-31 23:59:59' AS reopened
FROM product_history h
WHERE h.valid_from <= TIMESTAMP '2025-02-01'
