SELECT row_id, extract_date, id, prod, descr, price FROM product_rows
