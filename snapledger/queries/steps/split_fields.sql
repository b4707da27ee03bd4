-- uses: feed_fields
SELECT line_id, feed, fields FROM feed_fields
