-- uses: split_lines spellings
-- Every product line with its reasons, which are null for a valid one, and the id that it names.
SELECT l.*, s.fields,
       CASE WHEN id_field.is_int THEN TRY_CAST(s.fields[1] AS INTEGER) END AS id,
       CASE WHEN len(s.fields) <> 4 THEN 'NO_COLUMN-column count doesnt match'
            ELSE nullif(concat_ws('|',
                CASE WHEN NOT id_field.is_int THEN 'id-int DataTypeError' END,
                CASE WHEN NOT price_field.is_number THEN 'price-double DataTypeError' END), '')
       END AS reasons
FROM product_lines l
JOIN split_lines s ON s.source = 'product' AND s.line_id = l.line_id
LEFT JOIN spellings id_field ON id_field.field = s.fields[1]
LEFT JOIN spellings price_field ON price_field.field = s.fields[4]
