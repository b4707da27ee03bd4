-- uses: checked_lines
SELECT extract_date, sender, reason, count(*) AS n_lines, count(*) / any_value(n_all) AS share,
       min(line_id) AS first_line_id
FROM (
    SELECT *, unnest(string_split(reasons, '|')) AS reason
    FROM (SELECT *, count(*) OVER (PARTITION BY extract_date, sender) AS n_all FROM checked_lines)
)
GROUP BY ALL
