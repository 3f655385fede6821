WITH prods AS (SELECT DISTINCT * FROM products), ords AS (SELECT DISTINCT * FROM shop_orders),
     lns AS (SELECT DISTINCT * FROM order_lines), pays AS (SELECT DISTINCT * FROM payments),
     movs AS (SELECT DISTINCT * FROM stock_movements), revs AS (SELECT DISTINCT * FROM reviews)
SELECT 'products' AS "table", 'price' AS rule, product_id AS row_id FROM prods WHERE price < 0
UNION ALL SELECT 'products', 'cost', product_id FROM prods WHERE cost < 0
UNION ALL SELECT 'products', 'stock', product_id FROM prods WHERE stock < 0
UNION ALL SELECT 'shop_orders', 'total', order_id FROM ords WHERE total < 0
UNION ALL SELECT 'order_lines', 'quantity', line_id FROM lns WHERE quantity <= 0
UNION ALL SELECT 'order_lines', 'unit_price', line_id FROM lns WHERE unit_price < 0
UNION ALL SELECT 'payments', 'amount', payment_id FROM pays WHERE amount < 0
UNION ALL SELECT 'stock_movements', 'quantity', movement_id FROM movs WHERE quantity <= 0
UNION ALL SELECT 'reviews', 'rating', review_id FROM revs WHERE rating NOT BETWEEN 1 AND 5
