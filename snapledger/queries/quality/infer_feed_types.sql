-- uses: feed_fields spellings
WITH widths AS (
    SELECT feed, len(fields) AS width FROM feed_fields GROUP BY feed, width
    QUALIFY row_number() OVER (PARTITION BY feed ORDER BY count(*) DESC, width) = 1
), cells AS (
    SELECT feed, unnest(fields) AS field, unnest(range(1, width + 1))::INTEGER AS field_no
    FROM feed_fields JOIN widths USING (feed) WHERE len(fields) = width
), tried AS (
    SELECT feed, field_no, field, unnest(range(9)) AS preference,
           unnest(['boolean', 'int', 'long', 'double', 'date<yyyy-MM-dd>', 'date<dd.MM.yyyy>',
                   'timestamp<yyyy-MM-dd HH:mm:ss>', 'timestamp<yyyy-MM-dd''T''HH:mm:ss.SSSXXX>', 'string']) AS col_type,
           unnest([is_boolean, is_int, is_long, is_number,
                   strftime(try_strptime(field, '%Y-%m-%d'), '%Y-%m-%d') = field AND field[1:4] <> '0000',
                   strftime(try_strptime(field, '%d.%m.%Y'), '%d.%m.%Y') = field AND field[7:10] <> '0000',
                   strftime(try_strptime(field, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = field AND field[1:4] <> '0000',
                   strftime(try_strptime(field[1:23], '%Y-%m-%dT%H:%M:%S.%g'), '%Y-%m-%dT%H:%M:%S.%g') = field[1:23]
                       AND field[1:4] <> '0000'
                       AND regexp_full_match(field[24:], 'Z|[+-]((0[0-9]|1[0-7]):[0-5][0-9]|18:00)'),
                   field <> '']) AS passes
    FROM cells JOIN spellings USING (field)
)
SELECT feed, field_no, col_type, count(*) FILTER (field <> '') AS n_filled, count(*) FILTER (passes) AS n_passed
FROM tried
GROUP BY feed, field_no, col_type, preference
HAVING col_type = 'string' OR (n_filled > 0 AND n_passed * 10 >= n_filled * 9)
QUALIFY row_number() OVER (PARTITION BY feed, field_no ORDER BY preference) = 1
