WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
     p AS (SELECT DISTINCT product_id, price FROM products),
     num AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS ordinal
             FROM (SELECT DISTINCT product_id FROM p WHERE product_id IS NOT NULL)),
     m AS (SELECT count(*) AS m FROM num),
     per AS (SELECT order_id,
                    1 + CAST(floor(CAST(('0x' || substr(md5('42:lines:' || CAST(order_id AS VARCHAR)), 1, 8)) AS BIGINT)
                                   / 4294967296.0 * 5) AS INTEGER) AS n_lines
             FROM o),
     l AS (SELECT order_id, unnest(generate_series(1, n_lines)) AS pos FROM per),
     k AS (SELECT order_id, pos, CAST(order_id AS VARCHAR) || '-' || CAST(pos AS VARCHAR) AS line_key FROM l),
     d AS (SELECT order_id, pos, line_key,
                  CAST(floor(CAST(('0x' || substr(md5('42:product:' || line_key), 1, 8)) AS BIGINT)
                             / 4294967296.0 * (SELECT m FROM m)) AS BIGINT) + 1 AS ordinal,
                  1 + CAST(floor(CAST(('0x' || substr(md5('42:qty:' || line_key), 1, 8)) AS BIGINT)
                                 / 4294967296.0 * 4) AS INTEGER) AS quantity
           FROM k)
SELECT CAST(row_number() OVER (ORDER BY d.order_id, d.pos) AS BIGINT) AS line_id, d.order_id, num.product_id,
       d.quantity, p.price AS unit_price
FROM d JOIN num ON d.ordinal = num.ordinal JOIN p ON p.product_id = num.product_id
