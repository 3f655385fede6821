SELECT order_id,
       CASE WHEN status = 'pending' AND ordered_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN 'cancelled' ELSE status END AS status,
       coalesce(status = 'pending' AND ordered_at < TIMESTAMPTZ '2024-07-01 00:00:00+00', false) AS changed
FROM (SELECT DISTINCT * FROM shop_orders)
