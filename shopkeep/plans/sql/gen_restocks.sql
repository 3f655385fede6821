WITH p AS (SELECT DISTINCT product_id FROM products),
     r AS (SELECT p.product_id, n, p.product_id * 6 + n * 2 + 1 AS movement_id
           FROM p, (VALUES (1), (2), (3)) v(n))
SELECT movement_id, product_id, 'in' AS kind,
       CAST(20 + floor(CAST(('0x' || substr(md5('42:restock:' || CAST(movement_id AS VARCHAR)), 1, 8)) AS BIGINT)
                       / 4294967296.0 * 100) AS INTEGER) AS quantity,
       'Delivery to the warehouse' AS reason, CAST(NULL AS BIGINT) AS order_id,
       to_timestamp(epoch(TIMESTAMPTZ '2025-01-01 00:00:00+00') - 400 * 86400
         + floor(CAST(('0x' || substr(md5('42:restocked:' || CAST(movement_id AS VARCHAR)), 1, 8)) AS BIGINT)
                 / 4294967296.0 * (400 * 86400))) AS moved_at
FROM r
