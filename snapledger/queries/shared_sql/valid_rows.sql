SELECT *, row_id = min(row_id) OVER (PARTITION BY extract_date, id) AS is_first
FROM product_rows
WHERE id IS NOT NULL AND prod IS NOT NULL AND descr IS NOT NULL AND isfinite(price)
