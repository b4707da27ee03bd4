-- uses: valid_rows
-- The valid Parquet rows of the last extract but one, beside the first of their id in the last.
SELECT id, old.prod AS old_prod, old.descr AS old_descr, old.price AS old_price,
       new.prod AS new_prod, new.descr AS new_descr, new.price AS new_price
FROM (FROM valid_rows WHERE extract_date = (
    SELECT DISTINCT extract_date FROM product_rows ORDER BY 1 DESC LIMIT 1 OFFSET 1)) old
FULL JOIN (FROM valid_rows WHERE extract_date = (SELECT max(extract_date) FROM product_rows) AND is_first) new
    USING (id)
