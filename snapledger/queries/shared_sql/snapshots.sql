-- uses: valid_lines dates
SELECT dates.*, id, prod, descr, price, sender, line_id, {'prod': prod, 'descr': descr, 'price': price} AS vals
FROM valid_lines JOIN dates USING (extract_date)
QUALIFY line_id = min(line_id) OVER (PARTITION BY dates.extract_date, id)
