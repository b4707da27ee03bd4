-- uses: valid_lines
SELECT id, arrived_at AS last_seen_at, lead(arrived_at) OVER (PARTITION BY id ORDER BY arrived_at) AS back_at
FROM (SELECT DISTINCT id, arrived_at FROM valid_lines)
QUALIFY coalesce(back_at, (SELECT max(arrived_at) FROM product_lines)) > last_seen_at + INTERVAL 96 HOUR
