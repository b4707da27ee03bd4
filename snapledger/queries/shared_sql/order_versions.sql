-- Each order once, with the version in force; its values are null while the product is absent.
SELECT o.*, h.op,
       CASE WHEN h.op <> 'D' THEN h.version_id END AS version_id,
       CASE WHEN h.op <> 'D' THEN h.prod END AS prod,
       CASE WHEN h.op <> 'D' THEN h.price END AS price
FROM (SELECT DISTINCT * FROM product_orders) o
LEFT JOIN product_history h ON h.id = o.id AND h.valid_from <= o.ordered_at AND o.ordered_at < h.valid_to
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY h.valid_from DESC, h.version_id DESC) = 1
