-- uses: order_versions
SELECT order_id, id,
       CASE WHEN id IS NULL OR ordered_at IS NULL THEN 'incomplete'
            WHEN id NOT IN (SELECT id FROM product_history) THEN 'unknown'
            WHEN op IS NULL THEN 'uncovered' WHEN op = 'D' THEN 'deleted' ELSE 'matched' END AS status,
       version_id, prod, price, quantity * price AS amount
FROM order_versions
