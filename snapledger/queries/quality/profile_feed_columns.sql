-- uses: feed_cells
SELECT feed, extract_date, col_name, count(*) AS n_fields, count(*) FILTER (field = '') AS n_empty,
       count(*) FILTER (NOT ok) AS n_failed, count(DISTINCT field) AS n_distinct,
       min(length(field))::INTEGER AS min_length, max(length(field))::INTEGER AS max_length,
       first(field ORDER BY frequency DESC, field) AS top_field, max(frequency) AS top_count
FROM (SELECT *, count(*) OVER (PARTITION BY feed, extract_date, col_name, field) AS frequency FROM feed_cells)
GROUP BY ALL
