WITH p AS (SELECT DISTINCT * FROM products),
o AS (SELECT DISTINCT * REPLACE (ordered_at AT TIME ZONE 'UTC' AS ordered_at) FROM shop_orders),
m AS (SELECT product_id, CAST(moved_at AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN kind = 'in' THEN quantity ELSE -quantity END AS change
      FROM (SELECT DISTINCT * FROM stock_movements) WHERE kind IN ('in', 'out') AND moved_at IS NOT NULL),
period AS (SELECT CAST(date_trunc('month', min(ordered_at)) AS DATE) AS low, last_day(max(ordered_at)) AS high FROM o),
days AS (SELECT CAST(unnest(generate_series(low, high, INTERVAL 1 DAY)) AS DATE) AS day FROM period),
net AS (SELECT product_id, greatest(day, low) AS day, sum(change) AS net FROM m, period GROUP BY 1, 2),
daily AS (SELECT p.product_id, day,
                 CASE WHEN p.product_id IN (SELECT product_id FROM m)
                      THEN coalesce(sum(net) OVER (PARTITION BY p.product_id ORDER BY day), 0) ELSE p.stock END AS stock
          FROM p CROSS JOIN days LEFT JOIN net USING (product_id, day)),
stock AS (SELECT product_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(avg(stock) AS DOUBLE) AS avg_stock FROM daily GROUP BY 1, 2),
sold AS (SELECT product_id, CAST(date_trunc('month', ordered_at) AS DATE) AS month, sum(quantity) AS units
         FROM (SELECT DISTINCT * FROM order_lines) JOIN o USING (order_id) WHERE status <> 'cancelled' GROUP BY 1, 2)
SELECT product_id, month, CAST(coalesce(units, 0) AS BIGINT) AS units, avg_stock,
       CASE WHEN avg_stock > 0 THEN coalesce(units, 0) / avg_stock END AS turnover
FROM stock LEFT JOIN sold USING (product_id, month)
