-- uses: checked_lines
SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS n_lines, count(reasons) AS n_rejected,
       n_rejected * 10 > n_lines AS alert
FROM checked_lines GROUP BY hour_start
