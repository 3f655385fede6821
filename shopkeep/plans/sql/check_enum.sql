SELECT 'shop_orders' AS "table", 'status' AS "column", order_id AS row_id, status AS value
FROM (SELECT DISTINCT * FROM shop_orders)
WHERE status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
UNION ALL
SELECT 'status_updates', 'status', update_id, status FROM (SELECT DISTINCT * FROM status_updates)
WHERE status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
UNION ALL
SELECT 'payments', 'status', payment_id, status FROM (SELECT DISTINCT * FROM payments)
WHERE status NOT IN ('pending', 'succeeded', 'failed', 'refunded')
UNION ALL
SELECT 'payments', 'method', payment_id, method FROM (SELECT DISTINCT * FROM payments)
WHERE method NOT IN ('credit_card', 'debit_card', 'pse', 'cash')
UNION ALL
SELECT 'stock_movements', 'kind', movement_id, kind FROM (SELECT DISTINCT * FROM stock_movements)
WHERE kind NOT IN ('in', 'out')
