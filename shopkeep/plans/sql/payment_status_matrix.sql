WITH o AS (SELECT DISTINCT * FROM shop_orders),
     p AS (SELECT DISTINCT * FROM payments)
SELECT o.status AS order_status, p.status AS payment_status, CAST(count(*) AS BIGINT) AS payments
FROM p JOIN o ON p.order_id = o.order_id
GROUP BY o.status, p.status
ORDER BY coalesce(list_position(['pending','paid','shipped','delivered','cancelled'], o.status), 99),
         o.status COLLATE C,
         coalesce(list_position(['pending','succeeded','failed','refunded'], p.status), 99),
         p.status COLLATE C
