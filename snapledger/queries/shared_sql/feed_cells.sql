-- uses: feed_fields declared_columns spellings
-- Every field of the feed lines that have the declared width, checked against its column.
WITH placed AS (
    SELECT l.line_id, l.feed, l.extract_date, c.field_no, c.col_name, c.col_type, c.is_key,
           l.fields[c.field_no] AS field,
           replace(nullif(regexp_extract(c.col_type, '^(?:date|timestamp)<(.+)>$', 1), ''), '''', '') AS pattern
    FROM feed_fields l JOIN declared_columns c ON c.feed = l.feed AND c.width = len(l.fields)
), matched AS (
    SELECT *,
           regexp_full_match(field, replace(
               regexp_replace(regexp_escape(pattern), '[yMdHmsS]', '[0-9]', 'g'),
               'XXX', '(Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00))')) AS fits,
           list_transform(['yyyy', 'MM', 'dd', 'HH', 'mm', 'ss', 'SSS'], lambda part:
               CASE WHEN contains(pattern, part) THEN substr(field, strpos(pattern, part), length(part))
                    ELSE '00' END) AS p,
           CASE WHEN contains(pattern, 'XXX') THEN substr(field, strpos(pattern, 'XXX'), 6) END AS shift
    FROM placed
), timed AS (
    SELECT *,
           CASE WHEN fits AND p[1] <> '0000' AND p[4] < '24' AND p[6] < '60' THEN
               TRY_CAST(format('{}-{}-{} {}:{}:{}.{}', p[1], p[2], p[3], p[4], p[5], p[6], p[7]) AS TIMESTAMP)
               - coalesce(TRY_CAST(ltrim(shift, '+') || ':00' AS INTERVAL), INTERVAL 0 SECOND)
           END AS parsed_time
    FROM matched
)
SELECT *,
       CASE WHEN pattern IS NOT NULL THEN parsed_time IS NOT NULL
            WHEN col_type = 'int' THEN is_int
            WHEN col_type = 'long' THEN is_long
            WHEN col_type IN ('decimal', 'float', 'double') THEN is_number
            WHEN col_type = 'boolean' THEN is_boolean
            ELSE true END AS ok
FROM timed JOIN spellings USING (field)
