WITH k AS (SELECT DISTINCT product_id FROM products WHERE active = false)
SELECT product_id, 'order_lines' AS child_table, CAST(count(*) AS BIGINT) AS blocking_rows
FROM (SELECT DISTINCT * FROM order_lines) WHERE product_id IN (SELECT product_id FROM k) GROUP BY product_id
UNION ALL
SELECT product_id, 'stock_movements', CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT * FROM stock_movements) WHERE product_id IN (SELECT product_id FROM k) GROUP BY product_id
