-- uses: order_versions usable_changes
WITH latest AS (
    SELECT o.order_id, o.id, c.change_id, o.price AS old_price, CASE WHEN c.op <> 'D' THEN c.price END AS new_price,
           o.ordered_at, c.effective_at
    FROM order_versions o JOIN usable_changes c ON c.id = o.id AND c.effective_at <= o.ordered_at
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY c.effective_at DESC, c.change_id DESC) = 1
)
SELECT order_id, id, change_id, old_price, new_price
FROM latest
ANTI JOIN product_history h ON h.id = latest.id AND h.valid_from > effective_at AND h.valid_from <= ordered_at
WHERE old_price IS DISTINCT FROM new_price
