-- uses: change_rows
WITH RECURSIVE links AS (
    SELECT unnest([min(id), max(id)]) AS id, unnest([max(id), min(id)]) AS other
    FROM change_rows WHERE op <> 'U'
    GROUP BY extract_date, prod, descr
    HAVING count(*) = 2 AND count(DISTINCT op) = 2
), reached AS (
    SELECT id, other FROM links
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.id = reached.other
)
SELECT id, min(other) AS durable_id, count(*) AS n_ids FROM reached GROUP BY id
