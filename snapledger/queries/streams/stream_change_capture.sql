-- uses: snapshots
SELECT id, extract_date, if(lag(id) OVER life IS NULL, 'I', 'U') AS op, prod, descr, price,
       lag(price) OVER life AS old_price
FROM snapshots
WINDOW life AS (PARTITION BY id ORDER BY extract_date)
QUALIFY vals IS DISTINCT FROM lag(vals) OVER life
