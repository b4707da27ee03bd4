-- uses: feed_fields
SELECT line_id, feed, len(fields)::INTEGER AS n_fields, n_declared
FROM feed_fields JOIN (SELECT feed, count(*)::INTEGER AS n_declared FROM feed_columns GROUP BY feed) USING (feed)
WHERE n_fields <> n_declared
