-- Between two neighbouring starts, ends or month boundaries, the version in force stays the same.
WITH moments AS (
    SELECT DISTINCT id,
           unnest([valid_from, valid_to]
                  || generate_series(TIMESTAMP '2024-03-01', TIMESTAMP '2025-03-01', INTERVAL 1 MONTH)) AS since
    FROM product_history
), steps AS (
    SELECT *, date_diff('second', since, lead(since) OVER (PARTITION BY id ORDER BY since)) AS seconds FROM moments
), priced AS (
    SELECT steps.*, price
    FROM steps JOIN product_history h ON h.id = steps.id AND valid_from <= since AND since < valid_to
    WHERE since >= TIMESTAMP '2024-03-01' AND since < TIMESTAMP '2025-03-01'
    QUALIFY row_number() OVER (PARTITION BY steps.id, since ORDER BY valid_from DESC, version_id DESC) = 1
        AND op <> 'D' AND isfinite(price)
)
SELECT id, date_trunc('month', since)::DATE AS month_start, sum(seconds)::BIGINT AS n_seconds,
       sum(price * seconds) / sum(seconds) AS mean_price
FROM priced GROUP BY ALL
