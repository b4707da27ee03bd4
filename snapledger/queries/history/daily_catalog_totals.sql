SELECT as_of, prod, count(*) AS n_products, avg(price) FILTER (isfinite(price)) AS mean_price
FROM (
    SELECT as_of, prod, price
    FROM product_history
    JOIN (SELECT unnest(generate_series(DATE '2024-03-01', DATE '2025-03-02', INTERVAL 1 DAY))::DATE AS as_of)
        ON valid_from <= as_of AND as_of < valid_to
    QUALIFY row_number() OVER (PARTITION BY as_of, id ORDER BY valid_from DESC, version_id DESC) = 1 AND op <> 'D'
)
GROUP BY ALL
