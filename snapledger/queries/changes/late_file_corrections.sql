-- uses: change_rows valid_lines dates
WITH on_time AS (
    SELECT dates.*, id, prod, descr, price
    FROM valid_lines JOIN dates USING (extract_date)
    WHERE arrived_at::DATE <= dates.extract_date
    QUALIFY line_id = min(line_id) OVER (PARTITION BY dates.extract_date, id)
), published AS (
    SELECT new.extract_date, new.id, if(old.id IS NULL, 'I', 'U') AS op, new.prod, new.descr, new.price
    FROM on_time new LEFT JOIN on_time old ON old.id = new.id AND old.extract_date = new.date_before
    WHERE old.id IS NULL OR old.prod <> new.prod OR old.descr <> new.descr OR old.price <> new.price
    UNION ALL
    SELECT old.date_after, old.id, 'D', old.prod, old.descr, old.price
    FROM on_time old ANTI JOIN on_time new ON new.id = old.id AND new.extract_date = old.date_after
    WHERE old.date_after IS NOT NULL
)
SELECT extract_date, id, 'retract' AS correction, op, prod, descr, price FROM (FROM published EXCEPT FROM change_rows)
UNION ALL
SELECT extract_date, id, 'add', op, prod, descr, price FROM (FROM change_rows EXCEPT FROM published)
