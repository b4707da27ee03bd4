-- uses: checked_feeds
SELECT line_id, feed, key_fields, line FROM checked_feeds WHERE len(errors) = 0 AND key_fields IS NOT NULL
