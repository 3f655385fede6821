WITH cats AS (SELECT DISTINCT * FROM categories), prods AS (SELECT DISTINCT * FROM products),
     custs AS (SELECT DISTINCT * FROM customers), ords AS (SELECT DISTINCT * FROM shop_orders),
     lns AS (SELECT DISTINCT * FROM order_lines), pays AS (SELECT DISTINCT * FROM payments),
     movs AS (SELECT DISTINCT * FROM stock_movements), revs AS (SELECT DISTINCT * FROM reviews),
     upds AS (SELECT DISTINCT * FROM status_updates)
SELECT 'categories' AS "table", c AS "column", category_id AS row_id FROM cats,
  (VALUES ('category_id'), ('name'), ('created_at')) v(c)
  WHERE (c = 'category_id' AND category_id IS NULL) OR (c = 'name' AND name IS NULL) OR (c = 'created_at' AND created_at IS NULL)
UNION ALL
SELECT 'products', c, product_id FROM prods,
  (VALUES ('product_id'), ('sku'), ('name'), ('category_id'), ('price'), ('cost'), ('stock'), ('active'), ('created_at')) v(c)
  WHERE (c = 'product_id' AND product_id IS NULL) OR (c = 'sku' AND sku IS NULL) OR (c = 'name' AND name IS NULL)
     OR (c = 'category_id' AND category_id IS NULL) OR (c = 'price' AND price IS NULL) OR (c = 'cost' AND cost IS NULL)
     OR (c = 'stock' AND stock IS NULL) OR (c = 'active' AND active IS NULL) OR (c = 'created_at' AND created_at IS NULL)
UNION ALL
SELECT 'customers', c, customer_id FROM custs,
  (VALUES ('customer_id'), ('email'), ('name'), ('registered_at')) v(c)
  WHERE (c = 'customer_id' AND customer_id IS NULL) OR (c = 'email' AND email IS NULL) OR (c = 'name' AND name IS NULL)
     OR (c = 'registered_at' AND registered_at IS NULL)
UNION ALL
SELECT 'shop_orders', c, order_id FROM ords,
  (VALUES ('order_id'), ('customer_id'), ('status'), ('total'), ('ordered_at')) v(c)
  WHERE (c = 'order_id' AND order_id IS NULL) OR (c = 'customer_id' AND customer_id IS NULL) OR (c = 'status' AND status IS NULL)
     OR (c = 'total' AND total IS NULL) OR (c = 'ordered_at' AND ordered_at IS NULL)
UNION ALL
SELECT 'order_lines', c, line_id FROM lns,
  (VALUES ('line_id'), ('order_id'), ('product_id'), ('quantity'), ('unit_price')) v(c)
  WHERE (c = 'line_id' AND line_id IS NULL) OR (c = 'order_id' AND order_id IS NULL) OR (c = 'product_id' AND product_id IS NULL)
     OR (c = 'quantity' AND quantity IS NULL) OR (c = 'unit_price' AND unit_price IS NULL)
UNION ALL
SELECT 'payments', c, payment_id FROM pays,
  (VALUES ('payment_id'), ('order_id'), ('amount'), ('method'), ('status'), ('paid_at')) v(c)
  WHERE (c = 'payment_id' AND payment_id IS NULL) OR (c = 'order_id' AND order_id IS NULL) OR (c = 'amount' AND amount IS NULL)
     OR (c = 'method' AND method IS NULL) OR (c = 'status' AND status IS NULL) OR (c = 'paid_at' AND paid_at IS NULL)
UNION ALL
SELECT 'stock_movements', c, movement_id FROM movs,
  (VALUES ('movement_id'), ('product_id'), ('kind'), ('quantity'), ('moved_at'), ('recorded_at')) v(c)
  WHERE (c = 'movement_id' AND movement_id IS NULL) OR (c = 'product_id' AND product_id IS NULL) OR (c = 'kind' AND kind IS NULL)
     OR (c = 'quantity' AND quantity IS NULL) OR (c = 'moved_at' AND moved_at IS NULL) OR (c = 'recorded_at' AND recorded_at IS NULL)
UNION ALL
SELECT 'reviews', c, review_id FROM revs,
  (VALUES ('review_id'), ('product_id'), ('customer_id'), ('rating'), ('reviewed_at')) v(c)
  WHERE (c = 'review_id' AND review_id IS NULL) OR (c = 'product_id' AND product_id IS NULL) OR (c = 'customer_id' AND customer_id IS NULL)
     OR (c = 'rating' AND rating IS NULL) OR (c = 'reviewed_at' AND reviewed_at IS NULL)
UNION ALL
SELECT 'status_updates', c, update_id FROM upds,
  (VALUES ('update_id'), ('order_id'), ('status'), ('updated_at'), ('recorded_at')) v(c)
  WHERE (c = 'update_id' AND update_id IS NULL) OR (c = 'order_id' AND order_id IS NULL) OR (c = 'status' AND status IS NULL)
     OR (c = 'updated_at' AND updated_at IS NULL) OR (c = 'recorded_at' AND recorded_at IS NULL)
