WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     m AS (
       SELECT CAST(date_trunc('month', o.ordered_at AT TIME ZONE 'UTC') AS DATE) AS month,
              CAST(sum(CAST(l.quantity AS DECIMAL(18,0)) * l.unit_price) AS DECIMAL(20,2)) AS revenue
       FROM l JOIN o ON l.order_id = o.order_id
       WHERE o.status <> 'cancelled'
       GROUP BY 1)
SELECT month, revenue,
       CAST(sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(20,2)) AS cumulative
FROM m
ORDER BY month
