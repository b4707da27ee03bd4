-- uses: checked_feeds
SELECT line_id, feed, line || ',error,' || array_to_string(errors, '|') AS line
FROM checked_feeds WHERE len(errors) > 0
