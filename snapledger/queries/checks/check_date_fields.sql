-- uses: feed_cells
SELECT line_id, col_name, field, ok, strftime(parsed_time, '%Y-%m-%d %H:%M:%S.%g') AS parsed
FROM feed_cells WHERE pattern IS NOT NULL
