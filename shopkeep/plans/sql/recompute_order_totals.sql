WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT order_id, sum(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS line_sum
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id)
SELECT o.order_id, o.customer_id, o.status, CAST(coalesce(s.line_sum, 0) AS DECIMAL(18,2)) AS total, o.ordered_at
FROM o LEFT JOIN s ON o.order_id = s.order_id
