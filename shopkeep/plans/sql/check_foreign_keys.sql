WITH cats AS (SELECT DISTINCT * FROM categories), prods AS (SELECT DISTINCT * FROM products),
     custs AS (SELECT DISTINCT * FROM customers), ords AS (SELECT DISTINCT * FROM shop_orders),
     lns AS (SELECT DISTINCT * FROM order_lines), pays AS (SELECT DISTINCT * FROM payments),
     movs AS (SELECT DISTINCT * FROM stock_movements), revs AS (SELECT DISTINCT * FROM reviews),
     upds AS (SELECT DISTINCT * FROM status_updates)
SELECT 'categories' AS child_table, 'parent_id' AS child_column, category_id AS row_id, parent_id AS missing_id
FROM cats WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM cats)
UNION ALL SELECT 'products', 'category_id', product_id, category_id FROM prods
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM cats)
UNION ALL SELECT 'shop_orders', 'customer_id', order_id, customer_id FROM ords
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM custs)
UNION ALL SELECT 'reviews', 'customer_id', review_id, customer_id FROM revs
  WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM custs)
UNION ALL SELECT 'order_lines', 'product_id', line_id, product_id FROM lns
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM prods)
UNION ALL SELECT 'stock_movements', 'product_id', movement_id, product_id FROM movs
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM prods)
UNION ALL SELECT 'reviews', 'product_id', review_id, product_id FROM revs
  WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM prods)
UNION ALL SELECT 'order_lines', 'order_id', line_id, order_id FROM lns
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ords)
UNION ALL SELECT 'payments', 'order_id', payment_id, order_id FROM pays
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ords)
UNION ALL SELECT 'stock_movements', 'order_id', movement_id, order_id FROM movs
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ords)
UNION ALL SELECT 'status_updates', 'order_id', update_id, order_id FROM upds
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM ords)
