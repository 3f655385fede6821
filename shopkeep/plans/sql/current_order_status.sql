WITH o AS (SELECT DISTINCT * FROM shop_orders),
u AS (
  SELECT * FROM (SELECT DISTINCT * FROM status_updates)
  WHERE status IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled')
    AND order_id IN (SELECT order_id FROM o)),
last AS (
  SELECT order_id, arg_max(status, (updated_at, update_id)) AS status, max(updated_at) AS status_at
  FROM u GROUP BY order_id)
SELECT o.order_id, o.customer_id, coalesce(last.status, o.status) AS status, o.total, o.ordered_at, last.status_at
FROM o LEFT JOIN last ON o.order_id = last.order_id
