-- uses: valid_lines snapshots
SELECT id, CASE WHEN old.line_id IS NULL THEN 'new_only' WHEN new.line_id IS NULL THEN 'old_only' ELSE 'both' END AS side,
       old.line_id AS old_line_id, old.prod AS old_prod, old.descr AS old_descr, old.price AS old_price,
       new.line_id AS new_line_id, new.prod AS new_prod, new.descr AS new_descr, new.price AS new_price
FROM (FROM valid_lines WHERE extract_date = (SELECT min(extract_date) FROM product_lines)) old
FULL JOIN (FROM snapshots WHERE date_after IS NULL) new USING (id)
