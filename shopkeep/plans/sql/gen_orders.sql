WITH c AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS ordinal
           FROM (SELECT DISTINCT customer_id FROM customers WHERE customer_id IS NOT NULL)),
     m AS (SELECT count(*) AS m FROM c),
     ids AS (SELECT unnest(generate_series(1, (SELECT count(DISTINCT order_id) FROM shop_orders))) AS order_id),
     d AS (
       SELECT order_id,
              CAST(floor(CAST(('0x' || substr(md5('42:customer:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT)
                         / 4294967296.0 * (SELECT m FROM m)) AS BIGINT) + 1 AS ordinal,
              CAST(('0x' || substr(md5('42:status:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS us,
              CAST(('0x' || substr(md5('42:ordered:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS ut
       FROM ids)
SELECT CAST(d.order_id AS BIGINT) AS order_id, c.customer_id,
       ['pending', 'paid', 'shipped', 'delivered', 'cancelled'][CAST(floor(us * 5) AS INTEGER) + 1] AS status,
       CAST(0 AS DECIMAL(10,2)) AS total,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' - to_seconds(365 * 86400) + to_seconds(CAST(floor(ut * 365 * 86400) AS BIGINT)) AS ordered_at
FROM d JOIN c ON d.ordinal = c.ordinal
