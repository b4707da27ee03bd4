-- uses: checked_lines dates
WITH RECURSIVE extracts AS (
    SELECT date_no, extract_date, count(*) AS n_lines, count(reasons) AS n_rejected,
           coalesce(list(DISTINCT id) FILTER (reasons IS NULL), []) AS ids
    FROM checked_lines JOIN dates USING (extract_date) GROUP BY ALL
), decided AS (
    SELECT 0::BIGINT AS date_no, NULL::DATE AS baseline_date, 0::BIGINT AS n_baseline, 0::BIGINT AS n_deleted,
           '' AS decision, NULL::DATE AS accepted_date, []::INTEGER[] AS accepted_ids
    UNION ALL
    SELECT date_no, accepted_date, len(accepted_ids), n_gone, verdict,
           if(verdict = 'accepted', extract_date, accepted_date), if(verdict = 'accepted', ids, accepted_ids)
    FROM (
        SELECT e.*, d.accepted_date, d.accepted_ids,
               len(d.accepted_ids) - len(list_intersect(d.accepted_ids, e.ids)) AS n_gone,
               CASE WHEN e.n_rejected * 10 > e.n_lines THEN 'held_rejects'
                    WHEN n_gone * 5 > len(d.accepted_ids) THEN 'held_deletes' ELSE 'accepted' END AS verdict
        FROM decided d JOIN extracts e ON e.date_no = d.date_no + 1
    )
)
SELECT extract_date, baseline_date, n_lines, n_rejected, n_baseline, n_deleted, decision
FROM decided JOIN extracts USING (date_no)
