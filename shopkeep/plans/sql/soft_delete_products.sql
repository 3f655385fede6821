SELECT product_id, sku, name, category_id, price, cost, stock,
       CASE WHEN product_id IN (SELECT product_id FROM order_lines) THEN active ELSE false END AS active,
       created_at
FROM (SELECT DISTINCT * FROM products)
