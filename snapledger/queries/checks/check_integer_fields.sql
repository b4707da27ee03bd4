-- uses: feed_cells
SELECT line_id, col_name, field,
       CASE WHEN NOT is_integer THEN 'not_integer' WHEN NOT ok THEN 'out_of_range' ELSE 'ok' END AS verdict,
       CASE WHEN ok THEN TRY_CAST(field AS BIGINT) END AS parsed
FROM feed_cells WHERE col_type IN ('int', 'long')
