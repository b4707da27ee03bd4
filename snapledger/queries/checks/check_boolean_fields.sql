-- uses: feed_cells
SELECT feed, col_name, field, count(*) AS n_lines, ok, ok AND lower(field) = 'true' AS ok_true_only
FROM feed_cells WHERE col_type = 'boolean' GROUP BY ALL
