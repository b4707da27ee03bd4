-- uses: checked_feeds feed_cells
WITH line_keys AS (
    SELECT feed, string_agg(field, ',' ORDER BY field_no) AS raw_key,
           string_agg(if(col_type IN ('int', 'long'), TRY_CAST(field AS BIGINT)::VARCHAR, field), '-'
                      ORDER BY field_no) AS flat_key
    FROM feed_cells
    WHERE is_key AND line_id IN (SELECT line_id FROM checked_feeds WHERE len(errors) = 0)
    GROUP BY feed, line_id
)
SELECT feed, flat_key, list_sort(list(DISTINCT raw_key)) AS raw_keys, count(*) AS n_lines
FROM line_keys GROUP BY ALL HAVING count(DISTINCT raw_key) > 1
