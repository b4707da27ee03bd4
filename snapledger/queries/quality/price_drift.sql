-- uses: snapshots
WITH sides AS (
    SELECT extract_date, prod, price, 0 AS is_old FROM snapshots
    UNION ALL SELECT date_after, prod, price, 1 FROM snapshots
), shares AS (
    SELECT extract_date, prod,
           sum(is_old) OVER whole::BIGINT AS n_old, sum(1 - is_old) OVER whole::BIGINT AS n_new,
           sum(is_old) OVER up_to_price AS old_below, sum(1 - is_old) OVER up_to_price AS new_below
    FROM sides
    WINDOW whole AS (PARTITION BY extract_date, prod), up_to_price AS (PARTITION BY extract_date, prod ORDER BY price)
)
SELECT extract_date, prod, n_old, n_new, max(abs(old_below / n_old - new_below / n_new)) AS distance
FROM shares WHERE n_old > 0 AND n_new > 0 GROUP BY ALL
