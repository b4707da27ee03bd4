SELECT id, min(ordered_at)::VARCHAR AS valid_from,
       coalesce(known_from::VARCHAR, '9999-12-31 23:59:59') AS valid_to, count(DISTINCT order_id) AS n_orders
FROM product_orders
LEFT JOIN (SELECT id, min(valid_from) AS known_from FROM product_history GROUP BY id) USING (id)
WHERE id IS NOT NULL AND ordered_at IS NOT NULL AND (known_from IS NULL OR ordered_at < known_from)
GROUP BY id, known_from
