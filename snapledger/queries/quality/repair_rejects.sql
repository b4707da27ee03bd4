-- uses: checked_lines
WITH separated AS (
    SELECT line_id, extract_date,
           string_split(rtrim(if(contains(line, ','), line, replace(line, ';', ',')), ','), ',') AS f
    FROM checked_lines WHERE reasons IS NOT NULL
), stripped AS (
    SELECT *, trim(f[1], ' "' || chr(9)) AS id_text, trim(f[4], ' "' || chr(9)) AS price_text,
           split_part(lower(price_text), 'e', 1) AS mantissa
    FROM separated
), checked AS (
    SELECT *,
           len(f) = 4 AND regexp_full_match(id_text, '[+-]?[0-9]+') AND TRY_CAST(id_text AS INTEGER) IS NOT NULL
               AND regexp_full_match(price_text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,9})?') AS repaired,
           length(ltrim(replace(mantissa, '.', ''), '+-0')) > 2
               AND length(split_part(mantissa, '.', 2))
                   - coalesce(TRY_CAST(split_part(lower(price_text), 'e', 2) AS INTEGER), 0) > 2 AS too_precise
    FROM stripped
)
SELECT line_id, extract_date, repaired,
       CASE WHEN repaired THEN TRY_CAST(id_text AS INTEGER) END AS id,
       CASE WHEN repaired THEN f[2] END AS prod,
       CASE WHEN repaired THEN f[3] END AS descr,
       CASE WHEN NOT repaired THEN NULL
            WHEN NOT too_precise THEN TRY_CAST(price_text AS DOUBLE)
            WHEN abs(TRY_CAST(price_text AS DOUBLE)) < 0.001 THEN 0
            ELSE TRY_CAST(price_text AS DECIMAL(38, 2))::VARCHAR::DOUBLE END AS price
FROM checked
