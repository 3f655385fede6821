WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT DISTINCT * FROM products),
     k AS (SELECT DISTINCT * FROM categories)
SELECT l.line_id, l.order_id, o.ordered_at, o.status, o.customer_id, c.country,
       l.product_id, p.name AS product, p.category_id, k.name AS category, l.quantity, l.unit_price,
       CAST(CAST(l.quantity AS DECIMAL(18,0)) * l.unit_price AS DECIMAL(20,2)) AS revenue
FROM l JOIN o ON l.order_id = o.order_id JOIN p ON l.product_id = p.product_id
LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN k ON p.category_id = k.category_id
