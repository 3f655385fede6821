SELECT 'categories' AS "table", 'category_id' AS key, CAST(category_id AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows
FROM categories WHERE category_id IS NOT NULL GROUP BY category_id HAVING count(*) > 1
UNION ALL SELECT 'customers', 'customer_id', CAST(customer_id AS VARCHAR), count(*) FROM customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
UNION ALL SELECT 'products', 'product_id', CAST(product_id AS VARCHAR), count(*) FROM products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL SELECT 'shop_orders', 'order_id', CAST(order_id AS VARCHAR), count(*) FROM shop_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL SELECT 'order_lines', 'line_id', CAST(line_id AS VARCHAR), count(*) FROM order_lines WHERE line_id IS NOT NULL GROUP BY line_id HAVING count(*) > 1
UNION ALL SELECT 'payments', 'payment_id', CAST(payment_id AS VARCHAR), count(*) FROM payments WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) > 1
UNION ALL SELECT 'stock_movements', 'movement_id', CAST(movement_id AS VARCHAR), count(*) FROM stock_movements WHERE movement_id IS NOT NULL GROUP BY movement_id HAVING count(*) > 1
UNION ALL SELECT 'reviews', 'review_id', CAST(review_id AS VARCHAR), count(*) FROM reviews WHERE review_id IS NOT NULL GROUP BY review_id HAVING count(*) > 1
UNION ALL SELECT 'status_updates', 'update_id', CAST(update_id AS VARCHAR), count(*) FROM status_updates WHERE update_id IS NOT NULL GROUP BY update_id HAVING count(*) > 1
UNION ALL SELECT 'products', 'sku', sku, count(*) FROM products WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
UNION ALL SELECT 'customers', 'email', email, count(*) FROM customers WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'reviews', 'product_id,customer_id', CAST(product_id AS VARCHAR) || ',' || CAST(customer_id AS VARCHAR), count(*)
  FROM reviews WHERE product_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY product_id, customer_id HAVING count(*) > 1
