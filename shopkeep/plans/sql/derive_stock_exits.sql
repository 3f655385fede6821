SELECT l.line_id * 2 AS movement_id, l.product_id, 'out' AS kind, l.quantity, CAST(NULL AS VARCHAR) AS reason,
       l.order_id, o.ordered_at AS moved_at
FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM shop_orders) o ON l.order_id = o.order_id
