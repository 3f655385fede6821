SELECT 'categories' AS "table", 'name' AS "column", category_id AS row_id, CAST(length(name) AS INTEGER) AS length
FROM (SELECT DISTINCT * FROM categories) WHERE length(name) > 100
UNION ALL SELECT 'products', 'sku', product_id, length(sku) FROM (SELECT DISTINCT * FROM products) WHERE length(sku) > 50
UNION ALL SELECT 'products', 'name', product_id, length(name) FROM (SELECT DISTINCT * FROM products) WHERE length(name) > 200
UNION ALL SELECT 'customers', 'email', customer_id, length(email) FROM (SELECT DISTINCT * FROM customers) WHERE length(email) > 150
UNION ALL SELECT 'customers', 'name', customer_id, length(name) FROM (SELECT DISTINCT * FROM customers) WHERE length(name) > 150
UNION ALL SELECT 'customers', 'country', customer_id, length(country) FROM (SELECT DISTINCT * FROM customers) WHERE length(country) > 60
UNION ALL SELECT 'stock_movements', 'reason', movement_id, length(reason) FROM (SELECT DISTINCT * FROM stock_movements) WHERE length(reason) > 200
