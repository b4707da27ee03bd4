-- uses: split_lines
-- Every distinct field text, with the number and boolean types that it passes.
SELECT *,
       is_integer AND TRY_CAST(field AS INTEGER) IS NOT NULL AS is_int,
       is_integer AND TRY_CAST(field AS BIGINT) IS NOT NULL AS is_long,
       is_literal AND (n_digits <= 2 OR n_places <= 2) AS is_number,
       regexp_full_match(field, '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]') AS is_boolean
FROM (
    SELECT field,
           regexp_full_match(field, '[+-]?[0-9]+') AS is_integer,
           regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,9})?') AS is_literal,
           split_part(lower(field), 'e', 1) AS mantissa,
           CASE WHEN is_literal THEN greatest(1, length(ltrim(replace(mantissa, '.', ''), '+-0')))
           END::INTEGER AS n_digits,
           CASE WHEN is_literal THEN length(split_part(mantissa, '.', 2))
                                     - coalesce(TRY_CAST(split_part(lower(field), 'e', 2) AS INTEGER), 0)
           END::INTEGER AS n_places
    FROM (SELECT DISTINCT unnest(fields) AS field FROM split_lines)
)
