-- uses: checked_feeds feed_cells
SELECT line_id, TRY_CAST(fields[1] AS INTEGER) AS id, fields[2] AS prod, TRY_CAST(fields[3] AS BIGINT) AS barcode,
       CASE WHEN abs(TRY_CAST(fields[4] AS DOUBLE)) < 1e-19 THEN 0
            ELSE TRY_CAST(fields[4] AS DECIMAL(38, 18)) END AS cost,
       TRY_CAST(fields[5] AS FLOAT) AS weight, TRY_CAST(fields[6] AS DOUBLE) AS price,
       lower(fields[7]) = 'true' AS active, TRY_CAST(fields[8] AS DATE) AS listed_on, parsed_time AS edited_at
FROM checked_feeds JOIN (SELECT line_id, parsed_time FROM feed_cells WHERE col_name = 'edited_at') USING (line_id)
WHERE feed = 'details' AND len(errors) = 0 AND cost IS NOT NULL AND isfinite(weight) AND isfinite(price)
