WITH u AS (
  SELECT * FROM (SELECT DISTINCT * FROM status_updates)
  WHERE status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
    AND order_id IN (SELECT order_id FROM shop_orders)),
a AS (SELECT order_id, arg_max(status, update_id) AS s FROM u
      WHERE recorded_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY order_id),
b AS (SELECT order_id, arg_max(status, update_id) AS s FROM u
      WHERE recorded_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' GROUP BY order_id)
SELECT a.order_id, a.s AS old_status, b.s AS new_status, TIMESTAMPTZ '2025-01-01 00:00:00+00' AS changed_at
FROM a JOIN b ON a.order_id = b.order_id WHERE a.s <> b.s
