SELECT DISTINCT 'order_lines' AS "table", 'order_id' AS "column", line_id AS row_id FROM order_lines WHERE order_id = 2
UNION ALL
SELECT DISTINCT 'order_lines', 'product_id', line_id FROM order_lines WHERE product_id = 55
UNION ALL
SELECT DISTINCT 'shop_orders', 'customer_id', order_id FROM shop_orders WHERE customer_id = 123
UNION ALL
SELECT DISTINCT 'shop_orders', 'status', order_id FROM shop_orders WHERE status = 'cancelled'
