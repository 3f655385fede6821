WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT order_id, sum(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS line_sum
           FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
     t AS (SELECT o.order_id, o.status, o.ordered_at, coalesce(s.line_sum, 0) AS total
           FROM o LEFT JOIN s ON o.order_id = s.order_id),
     p AS (
       SELECT order_id, CAST(total AS DECIMAL(10,2)) AS amount,
              ['credit_card', 'debit_card', 'pse', 'cash'][CAST(floor(CAST(('0x' || substr(md5('42:method:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 * 4) AS INTEGER) + 1] AS method,
              CASE WHEN status IN ('paid', 'shipped', 'delivered') THEN 'succeeded'
                   WHEN status = 'cancelled' THEN ['failed', 'refunded'][CAST(floor(CAST(('0x' || substr(md5('42:refund:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 * 2) AS INTEGER) + 1]
                   ELSE 'pending' END AS status,
              ordered_at + to_seconds(CAST(floor(CAST(('0x' || substr(md5('42:paid:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 * 2 * 86400) AS BIGINT)) AS paid_at
       FROM t WHERE total > 0)
SELECT CAST(row_number() OVER (ORDER BY order_id) AS BIGINT) AS payment_id, order_id, amount, method, status, paid_at
FROM p
