-- uses: change_rows
WITH worded AS (
    SELECT *, list_distinct(list_transform(regexp_extract_all(descr, '[A-Za-z0-9]+'), lambda w: lower(w))) AS words
    FROM change_rows WHERE op <> 'U'
)
SELECT extract_date, old.id AS old_id, new.id AS new_id,
       len(list_intersect(old.words, new.words)) / len(list_distinct(old.words || new.words)) AS similarity
FROM (FROM worded WHERE op = 'D' AND len(words) >= 3) old
JOIN (FROM worded WHERE op = 'I' AND len(words) >= 3) new USING (extract_date, prod)
WHERE similarity >= 0.7::DOUBLE
