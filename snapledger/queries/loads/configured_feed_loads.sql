-- uses: checked_feeds
WITH feeds AS (
    SELECT feed, min(extract_date) AS earliest, max(extract_date) AS latest
    FROM feed_lines WHERE feed IN (SELECT feed FROM feed_columns WHERE is_key) GROUP BY feed
), good AS (
    SELECT * FROM checked_feeds JOIN feeds USING (feed) WHERE len(errors) = 0
), pairs AS (
    SELECT feed, rtrim(old.line, ',') AS old_line, new.line AS new_line, feeds.latest || '_00:00:00' AS run_time
    FROM (FROM good WHERE extract_date = earliest) old
    FULL JOIN (
        SELECT feed, key_fields, arg_min(line, line_id) AS line FROM good WHERE extract_date = latest GROUP BY ALL
    ) new USING (feed, key_fields)
    JOIN feeds USING (feed)
)
SELECT feed, coalesce(new_line, old_line) AS payload, run_time AS valid_from, '9999-12-31 23:59:59' AS valid_to,
       CASE WHEN old_line IS NULL THEN 'I' WHEN new_line IS NULL THEN 'D' ELSE 'U' END AS op
FROM pairs
UNION ALL
SELECT feed, old_line, run_time, run_time, 'U' FROM pairs WHERE old_line IS NOT NULL
