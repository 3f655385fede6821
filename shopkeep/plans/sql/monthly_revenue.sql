WITH o AS (SELECT DISTINCT * FROM shop_orders),
     l AS (SELECT DISTINCT * FROM order_lines),
     m AS (
       SELECT CAST(date_trunc('month', o.ordered_at AT TIME ZONE 'UTC') AS DATE) AS month,
              CAST(sum(CAST(l.quantity AS DECIMAL(18,0)) * l.unit_price) AS DECIMAL(20,2)) AS revenue
       FROM l JOIN o ON l.order_id = o.order_id
       WHERE o.status <> 'cancelled'
       GROUP BY 1),
     w AS (
       SELECT month, revenue,
              sum(revenue) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative,
              lag(revenue) OVER (ORDER BY month) AS previous
       FROM m),
     c AS (
       SELECT *, CAST(revenue * 100 AS HUGEINT) AS r, CAST(previous * 100 AS HUGEINT) AS p FROM w)
SELECT month, revenue, CAST(cumulative AS DECIMAL(20,2)) AS cumulative,
       CASE WHEN p IS NULL OR p = 0 OR r IS NULL THEN NULL
            ELSE CAST(CAST(sign((r - p) * p) * ((abs((r - p) * 10000) * 2 + abs(p)) // (2 * abs(p)))
                      AS DECIMAL(30,0)) * 0.01 AS DECIMAL(20,2)) END AS change_pct
FROM c
ORDER BY month
