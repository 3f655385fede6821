SELECT * FROM products WHERE category_id = 4
