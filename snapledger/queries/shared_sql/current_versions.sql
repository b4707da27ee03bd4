SELECT * FROM product_history
WHERE valid_to = TIMESTAMP '9999-12-31 23:59:59'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY valid_from DESC, version_id DESC) = 1
