-- uses: checked_feeds
SELECT line_id, feed, len(errors) = 0 AS good, errors FROM checked_feeds
