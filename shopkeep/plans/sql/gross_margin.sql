WITH t AS (
  SELECT l.product_id, CAST(date_trunc('month', o.ordered_at AT TIME ZONE 'UTC') AS DATE) AS month,
         CAST(sum(l.quantity) AS BIGINT) AS units,
         CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * l.unit_price) AS DECIMAL(20,2)) AS revenue,
         CAST(sum(CAST(l.quantity AS DECIMAL(10,0)) * p.cost) AS DECIMAL(20,2)) AS cost
  FROM (SELECT DISTINCT * FROM order_lines) l
  JOIN (SELECT DISTINCT * FROM shop_orders) o USING (order_id)
  JOIN (SELECT DISTINCT * FROM products) p ON p.product_id = l.product_id
  WHERE o.status <> 'cancelled' AND l.unit_price IS NOT NULL AND p.cost IS NOT NULL
  GROUP BY 1, 2),
c AS (SELECT *, CAST((revenue - cost) * 100 AS HUGEINT) * 10000 AS n, CAST(revenue * 100 AS HUGEINT) AS d FROM t)
SELECT product_id, month, units, revenue, cost, CAST(revenue - cost AS DECIMAL(20,2)) AS margin,
       CASE WHEN d > 0 THEN CAST(CAST(sign(n) * ((2 * abs(n) + d) // (2 * d)) AS DECIMAL(30,2)) / 100 AS DECIMAL(20,2)) END AS margin_pct
FROM c
