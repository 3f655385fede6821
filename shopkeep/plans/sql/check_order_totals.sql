WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     s AS (SELECT order_id,
                  CAST(coalesce(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price), 0) AS DECIMAL(18,2)) AS line_sum
           FROM l GROUP BY order_id)
SELECT o.order_id, o.total, s.line_sum FROM o JOIN s ON o.order_id = s.order_id
WHERE o.total <> s.line_sum
