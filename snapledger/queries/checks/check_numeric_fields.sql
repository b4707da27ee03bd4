-- uses: feed_cells
SELECT line_id, col_name, field, n_digits, n_places,
       CASE WHEN NOT is_literal THEN 'not_number' WHEN NOT ok THEN 'too_precise' ELSE 'ok' END AS verdict
FROM feed_cells WHERE col_type IN ('decimal', 'float', 'double')
