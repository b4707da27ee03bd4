SELECT row_id, extract_date, reasons IS NULL AS good, reasons
FROM (
    SELECT *, nullif(concat_ws('|',
        CASE WHEN id IS NULL THEN 'id-long DataTypeError' END,
        CASE WHEN prod IS NULL THEN 'prod-string DataTypeError' END,
        CASE WHEN descr IS NULL THEN 'descr-string DataTypeError' END,
        CASE WHEN price IS NULL OR NOT isfinite(price) THEN 'price-double DataTypeError' END), '') AS reasons
    FROM product_rows
)
