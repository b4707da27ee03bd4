-- uses: order_versions
SELECT date_trunc('month', ordered_at)::DATE AS month_start, prod AS prod_then, prod_now,
       count(*) AS n_orders, sum(quantity * price) AS revenue
FROM order_versions
JOIN (SELECT id, last(prod ORDER BY valid_from, version_id) AS prod_now FROM product_history GROUP BY id) USING (id)
WHERE quantity > 0 AND isfinite(price)
GROUP BY ALL
