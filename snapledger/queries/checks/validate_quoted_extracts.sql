WITH syntax AS (
    SELECT '^' || array_to_string(repeat(['("(?:[^"]|"")*"|[^",][^,]*|)'], 4), ',') || '$' AS four_fields
), unquoted AS (
    SELECT line_id, regexp_matches(line, (FROM syntax)) AS well_formed,
           list_transform(
               [regexp_extract(line, (FROM syntax), 1), regexp_extract(line, (FROM syntax), 2),
                regexp_extract(line, (FROM syntax), 3), regexp_extract(line, (FROM syntax), 4)],
               lambda raw: if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw)) AS f
    FROM product_lines
), checked AS (
    SELECT *, split_part(lower(f[4]), 'e', 1) AS mantissa,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN NOT regexp_full_match(f[1], '[+-]?[0-9]+') OR TRY_CAST(f[1] AS INTEGER) IS NULL THEN 'bad_id'
                WHEN NOT regexp_full_match(f[4], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,9})?')
                    THEN 'bad_price'
                WHEN length(ltrim(replace(mantissa, '.', ''), '+-0')) > 2
                     AND length(split_part(mantissa, '.', 2))
                         - coalesce(TRY_CAST(split_part(lower(f[4]), 'e', 2) AS INTEGER), 0) > 2 THEN 'bad_price'
                ELSE 'ok' END AS verdict
    FROM unquoted
)
SELECT line_id, verdict, TRY_CAST(f[1] AS INTEGER) AS id, f[2] AS prod, f[3] AS descr,
       TRY_CAST(f[4] AS DOUBLE) AS price
FROM (SELECT line_id, verdict, CASE WHEN verdict = 'ok' THEN f END AS f FROM checked)
