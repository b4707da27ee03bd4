-- uses: current_versions
SELECT id, version_id, prod, descr, price, valid_from::VARCHAR AS valid_from,
       (SELECT h.price FROM product_history h
        WHERE h.id = now.id AND (h.valid_from, h.version_id) < (now.valid_from, now.version_id)
          AND h.op <> 'D' AND h.price IS NOT NULL AND h.price IS DISTINCT FROM now.price
        ORDER BY h.valid_from DESC, h.version_id DESC LIMIT 1) AS previous_price,
       (SELECT min(h.valid_from) FROM product_history h WHERE h.id = now.id)::VARCHAR AS first_listed
FROM current_versions now
WHERE op <> 'D'
