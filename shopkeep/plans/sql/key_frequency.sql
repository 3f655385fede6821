SELECT 'products_per_category' AS measure, CAST(category_id AS VARCHAR) AS key, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM products) GROUP BY category_id
UNION ALL
SELECT 'orders_per_customer', CAST(customer_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY customer_id
UNION ALL
SELECT 'lines_per_product', CAST(product_id AS VARCHAR), CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM order_lines) GROUP BY product_id
UNION ALL
SELECT 'movements_per_kind', kind, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM stock_movements) GROUP BY kind
