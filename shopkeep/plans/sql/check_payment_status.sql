WITH o AS (SELECT DISTINCT * FROM shop_orders),
     p AS (SELECT DISTINCT * FROM payments)
SELECT p.payment_id, p.order_id, o.status AS order_status, p.status AS payment_status
FROM p JOIN o ON p.order_id = o.order_id
WHERE o.status IN ('paid', 'shipped', 'delivered') AND p.status IS DISTINCT FROM 'succeeded'
