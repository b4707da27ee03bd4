-- uses: order_versions
SELECT ordered_at::DATE AS order_date, prod, count(*) AS n_orders, count(*) FILTER (isfinite(price)) AS n_priced,
       coalesce(sum(quantity * price) FILTER (isfinite(price)), 0) AS revenue
FROM order_versions
WHERE ordered_at IS NOT NULL AND quantity > 0
GROUP BY ALL
