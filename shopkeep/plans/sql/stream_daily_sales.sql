WITH o AS (SELECT DISTINCT * FROM shop_orders),
     u AS (SELECT order_id, arg_max(status, (updated_at, update_id)) AS status FROM status_updates
           WHERE status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled') GROUP BY order_id),
     l AS (SELECT order_id, sum(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS amount FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
     s AS (SELECT CAST(ordered_at AS DATE) AS day, coalesce(u.status, o.status) <> 'cancelled' AS counts, coalesce(l.amount, 0) AS amount
           FROM o LEFT JOIN u ON o.order_id = u.order_id LEFT JOIN l ON o.order_id = l.order_id)
SELECT day, count(*) FILTER (counts) AS orders, CAST(coalesce(sum(amount) FILTER (counts), 0) AS DECIMAL(20,2)) AS revenue
FROM s GROUP BY day
