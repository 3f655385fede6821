WITH k AS (SELECT DISTINCT order_id FROM shop_orders
           WHERE status = 'cancelled' AND ordered_at < TIMESTAMPTZ '2023-07-01 00:00:00+00')
SELECT 'shop_orders' AS "table", order_id AS row_id, 'deleted' AS action FROM k
UNION ALL SELECT DISTINCT 'order_lines', line_id, 'deleted' FROM order_lines WHERE order_id IN (SELECT order_id FROM k)
UNION ALL SELECT DISTINCT 'payments', payment_id, 'deleted' FROM payments WHERE order_id IN (SELECT order_id FROM k)
UNION ALL SELECT DISTINCT 'status_updates', update_id, 'deleted' FROM status_updates WHERE order_id IN (SELECT order_id FROM k)
UNION ALL SELECT DISTINCT 'stock_movements', movement_id, 'detached' FROM stock_movements WHERE order_id IN (SELECT order_id FROM k)
