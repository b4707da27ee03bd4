-- uses: snapshots dates
SELECT now.extract_date, now.id, if(coalesce(one_back.id, two_back.id) IS NULL, 'I', 'U') AS op,
       now.prod, now.descr, now.price
FROM snapshots now
LEFT JOIN snapshots one_back ON one_back.id = now.id AND one_back.date_no = now.date_no - 1
LEFT JOIN snapshots two_back ON two_back.id = now.id AND two_back.date_no = now.date_no - 2
WHERE coalesce(one_back.vals, two_back.vals) IS DISTINCT FROM now.vals
UNION ALL
SELECT dates.extract_date, seen.id, 'D', seen.prod, seen.descr, seen.price
FROM snapshots seen
JOIN dates ON dates.date_no = seen.date_no + 2
ANTI JOIN snapshots again ON again.id = seen.id AND again.date_no - seen.date_no IN (1, 2)
