-- uses: snapshots
SELECT new.extract_date, new.id, CASE WHEN old.id IS NULL THEN 'I' ELSE 'U' END AS op,
       new.prod, new.descr, new.price
FROM snapshots new
LEFT JOIN snapshots old ON old.id = new.id AND old.extract_date = new.date_before
WHERE old.vals IS DISTINCT FROM new.vals
UNION ALL
SELECT old.date_after, old.id, 'D', old.prod, old.descr, old.price
FROM snapshots old
ANTI JOIN snapshots new ON new.id = old.id AND new.extract_date = old.date_after
WHERE old.date_after IS NOT NULL
