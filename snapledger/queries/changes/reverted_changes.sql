-- uses: snapshots
SELECT odd.extract_date, odd.id,
       list_where(['prod', 'descr', 'price'],
                  [usual.prod <> odd.prod, usual.descr <> odd.descr, usual.price <> odd.price]) AS changed,
       usual.price AS usual_price, odd.price AS odd_price
FROM snapshots odd
JOIN snapshots usual ON usual.id = odd.id AND usual.extract_date = odd.date_before
JOIN snapshots again ON again.id = odd.id AND again.extract_date = odd.date_after
WHERE usual.vals = again.vals AND usual.vals <> odd.vals
