WITH l AS (SELECT DISTINCT * FROM order_lines),
     o AS (SELECT DISTINCT * FROM shop_orders),
     j AS (SELECT l.line_id, l.product_id, o.customer_id, o.ordered_at FROM l JOIN o ON l.order_id = o.order_id),
     s AS (SELECT *, CAST(('0x' || substr(md5('42:pick:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 AS pick
           FROM j
           WHERE CAST(('0x' || substr(md5('42:sample:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.35),
     kept AS (SELECT product_id, customer_id, arg_min(line_id, (pick, line_id)) AS line_id,
                     arg_min(ordered_at, (pick, line_id)) AS ordered_at
              FROM s GROUP BY product_id, customer_id),
     r AS (
       SELECT product_id, customer_id,
              CAST(1 + floor(CAST(('0x' || substr(md5('42:rating:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT)
                             / 4294967296.0 * 5) AS SMALLINT) AS rating,
              ['My daughter loves it', 'The box was dented', 'Smaller than I thought', 'Ordered a second one',
               'Sent it back', NULL][CAST(floor(CAST(('0x' || substr(md5('42:comment:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT)
                             / 4294967296.0 * 6) AS INTEGER) + 1] AS comment,
              ordered_at + to_seconds(CAST(floor(CAST(('0x' || substr(md5('42:reviewed:' || CAST(line_id AS VARCHAR)), 1, 8)) AS BIGINT)
                             / 4294967296.0 * 20 * 86400) AS BIGINT)) AS reviewed_at
       FROM kept)
SELECT CAST(row_number() OVER (ORDER BY product_id, customer_id) AS BIGINT) AS review_id,
       product_id, customer_id, rating, comment, reviewed_at
FROM r
