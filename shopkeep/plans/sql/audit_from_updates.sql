WITH u AS (
  SELECT * FROM (SELECT DISTINCT * FROM status_updates)
  WHERE status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
    AND order_id IN (SELECT order_id FROM shop_orders)),
l AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY update_id) AS old_status FROM u)
SELECT update_id, order_id, old_status, status AS new_status, recorded_at AS changed_at
FROM l WHERE old_status IS NOT NULL AND old_status <> status
