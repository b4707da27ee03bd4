-- uses: feed_cells
SELECT feed, col_name, regexp_replace(regexp_replace(field, '[0-9]+', '9', 'g'), '[A-Za-z]+', 'a', 'g') AS shape,
       count(*) AS n_fields, arg_min(field, line_id) AS example
FROM feed_cells WHERE NOT ok GROUP BY ALL
