WITH s AS (SELECT order_id, product_id, sum(quantity) AS sold FROM (SELECT DISTINCT * FROM order_lines)
           WHERE order_id IN (SELECT order_id FROM shop_orders) GROUP BY ALL),
     e AS (SELECT order_id, product_id, sum(quantity) AS exited FROM (SELECT DISTINCT * FROM stock_movements) WHERE kind = 'out' GROUP BY ALL),
     b AS (SELECT coalesce(s.order_id, e.order_id) AS order_id, coalesce(s.product_id, e.product_id) AS product_id,
                  CAST(coalesce(sold, 0) AS BIGINT) AS sold, CAST(coalesce(exited, 0) AS BIGINT) AS exited
           FROM s FULL JOIN e ON s.order_id = e.order_id AND s.product_id = e.product_id)
SELECT b.order_id, b.product_id, sold, exited, CAST((exited - sold) * p.cost AS DECIMAL(20,2)) AS cost
FROM b LEFT JOIN products p ON b.product_id = p.product_id
WHERE sold <> exited
