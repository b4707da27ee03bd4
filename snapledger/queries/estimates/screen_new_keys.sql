-- uses: snapshots
SELECT id, prod, descr, price
FROM snapshots
QUALIFY date_after IS NULL AND count(*) OVER (PARTITION BY id) = 1
