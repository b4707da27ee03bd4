SELECT version_id, id, prod, descr, price, valid_from::VARCHAR AS valid_from, valid_to::VARCHAR AS valid_to, op,
       CASE WHEN h.valid_to < TIMESTAMP '2024-09-01'
                 AND row_number() OVER (PARTITION BY id ORDER BY h.valid_from DESC, version_id DESC) > 1
            THEN strftime(h.valid_to, '%Y-%m') END AS archive_month
FROM product_history h
