-- uses: feed_cells
SELECT split_part(col_type, '<', 1) AS type_name, feed, extract_date, col_name,
       count(*) AS n_fields, count(*) FILTER (NOT ok) AS n_failed,
       min(line_id) FILTER (NOT ok) AS first_failed_line_id
FROM feed_cells GROUP BY ALL
