SELECT *,
       row_number() OVER (PARTITION BY feed ORDER BY column_no) AS field_no,
       count(*) OVER (PARTITION BY feed) AS width
FROM feed_columns
