-- uses: snapshots
SELECT extract_date, row_number() OVER (PARTITION BY extract_date ORDER BY factor DESC, id)::INTEGER AS place,
       id, old_price, new_price, factor
FROM (
    SELECT new.extract_date, new.id, old.price AS old_price, new.price AS new_price,
           greatest(old.price, new.price) / least(old.price, new.price) AS factor
    FROM snapshots new JOIN snapshots old ON old.id = new.id AND old.extract_date = new.date_before
    WHERE old.price > 0 AND new.price > 0 AND isfinite(old.price) AND isfinite(new.price) AND old.price <> new.price
)
QUALIFY place <= 20
