WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS ordinal
           FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)),
     m AS (SELECT count(*) AS n FROM c),
     o AS (SELECT DISTINCT order_id FROM shop_orders),
     d AS (SELECT o.order_id,
                  CAST(floor(CAST(('0x' || substr(md5('42:customer:' || CAST(o.order_id AS VARCHAR)), 1, 8)) AS BIGINT)
                             / 4294967296.0 * m.n) AS BIGINT) + 1 AS ordinal
           FROM o, m)
SELECT d.order_id, c.customer_id FROM d JOIN c ON d.ordinal = c.ordinal
