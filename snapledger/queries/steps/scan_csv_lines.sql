SELECT line FROM product_lines
