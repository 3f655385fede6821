SELECT l.order_id, CAST(coalesce(sum(CAST(l.quantity AS DECIMAL(18,0)) * l.unit_price), 0) AS DECIMAL(18,2)) AS total
FROM (SELECT DISTINCT * FROM order_lines) l
WHERE l.order_id IN (SELECT order_id FROM shop_orders)
GROUP BY l.order_id
