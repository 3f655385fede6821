SELECT 'categories' AS "table", CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT category_id) AS BIGINT) AS distinct_rows FROM categories
UNION ALL SELECT 'products', count(*), count(DISTINCT product_id) FROM products
UNION ALL SELECT 'customers', count(*), count(DISTINCT customer_id) FROM customers
UNION ALL SELECT 'shop_orders', count(*), count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'order_lines', count(*), count(DISTINCT line_id) FROM order_lines
UNION ALL SELECT 'payments', count(*), count(DISTINCT payment_id) FROM payments
UNION ALL SELECT 'stock_movements', count(*), count(DISTINCT movement_id) FROM stock_movements
UNION ALL SELECT 'reviews', count(*), count(DISTINCT review_id) FROM reviews
UNION ALL SELECT 'status_updates', count(*), count(DISTINCT update_id) FROM status_updates
