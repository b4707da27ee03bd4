-- uses: snapshots
SELECT id, min(extract_date) AS first_date, max(extract_date) AS last_date, count(*) AS n_dates,
       count(*) FILTER (last_seen <> date_before) AS n_returns, count(*) FILTER (last_vals <> vals) AS n_changes,
       bool_or(date_after IS NULL) AS listed
FROM (
    SELECT *, lag(extract_date) OVER life AS last_seen, lag(vals) OVER life AS last_vals
    FROM snapshots WINDOW life AS (PARTITION BY id ORDER BY extract_date)
)
GROUP BY id
