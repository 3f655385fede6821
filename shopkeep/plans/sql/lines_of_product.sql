SELECT DISTINCT * FROM order_lines WHERE product_id = 3
