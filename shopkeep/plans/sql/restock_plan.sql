WITH RECURSIVE
  w AS (SELECT l.product_id, CAST(floor((epoch_us(TIMESTAMPTZ '2025-01-01 00:00:00+00') - epoch_us(o.ordered_at) - 1) / 604800000000) AS BIGINT) AS week,
               CAST(sum(l.quantity) AS DOUBLE) AS units
        FROM (SELECT DISTINCT * FROM order_lines) l JOIN (SELECT DISTINCT * FROM shop_orders) o ON l.order_id = o.order_id
        WHERE o.status <> 'cancelled' AND o.ordered_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY ALL),
  a AS (SELECT i / 10.0::DOUBLE AS alpha FROM range(1, 10) t(i)),
  f AS (SELECT w.product_id, alpha, week, units AS level, 0::DOUBLE AS error
        FROM w JOIN (SELECT product_id, max(week) AS week FROM w GROUP BY ALL) USING (product_id, week), a
        UNION ALL
        SELECT f.product_id, alpha, f.week - 1, level + alpha * (coalesce(w.units, 0) - level), error + (coalesce(w.units, 0) - level) ^ 2
        FROM f LEFT JOIN w ON w.product_id = f.product_id AND w.week = f.week - 1 WHERE f.week > 0),
  d AS (SELECT product_id, greatest(4 * arg_min(level, (round(error, 6), alpha)), 0) AS demand FROM f WHERE week = 0 GROUP BY product_id),
  m AS (SELECT product_id, sum(CASE WHEN kind = 'in' THEN quantity ELSE -quantity END) AS net
        FROM (SELECT DISTINCT * FROM stock_movements) WHERE kind IN ('in', 'out') GROUP BY product_id)
SELECT p.product_id, coalesce(d.demand, 0) AS demand, CAST(coalesce(m.net, p.stock) AS BIGINT) AS stock,
       CAST(greatest(ceil(round(coalesce(d.demand, 0) - coalesce(m.net, p.stock), 6)), 0) AS BIGINT) AS to_order
FROM products p LEFT JOIN d ON p.product_id = d.product_id LEFT JOIN m ON p.product_id = m.product_id
WHERE p.active IS NOT FALSE
