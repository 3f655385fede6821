WITH o AS (SELECT DISTINCT * FROM shop_orders),
     p AS (SELECT order_id,
                  sum(CASE WHEN status = 'succeeded' THEN amount END) AS settled,
                  count(*) AS attempts
           FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id),
     j AS (SELECT o.order_id, o.status, CAST(o.total AS DECIMAL(20,2)) AS total,
                  CASE WHEN o.status = 'cancelled' THEN 0 ELSE o.total END AS owed,
                  CAST(coalesce(p.settled, 0) AS DECIMAL(20,2)) AS settled, coalesce(p.attempts, 0) AS attempts
           FROM o LEFT JOIN p ON o.order_id = p.order_id)
SELECT order_id, status, total, settled, CAST(owed - settled AS DECIMAL(20,2)) AS outstanding,
       CAST(attempts AS BIGINT) AS attempts,
       CASE WHEN owed - settled = 0 THEN 'settled' WHEN owed - settled > 0 THEN 'underpaid' ELSE 'overpaid' END AS state
FROM j
