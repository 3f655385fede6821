SELECT product_id, price, cost FROM products WHERE cost >= price
