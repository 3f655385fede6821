WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     n AS (SELECT product_id, CAST(count(*) AS DOUBLE) AS n FROM h GROUP BY product_id),
     c AS (SELECT a.product_id AS because_id, b.product_id, CAST(count(*) AS DOUBLE) AS both_n
           FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
     s AS (SELECT because_id, c.product_id, both_n * both_n / (x.n * y.n) AS score
           FROM c JOIN n x ON x.product_id = c.product_id JOIN n y ON y.product_id = c.because_id),
     b AS (SELECT DISTINCT o.customer_id, h.product_id FROM shop_orders o JOIN h ON o.order_id = h.order_id
           WHERE o.customer_id IN (SELECT customer_id FROM customers)),
     r AS (SELECT b.customer_id, s.product_id, max(score) AS score, arg_min(because_id, (-score, because_id)) AS because_id
           FROM b JOIN s ON b.product_id = s.because_id
           WHERE s.product_id IN (SELECT product_id FROM products WHERE active IS NOT FALSE) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score, because_id
FROM r ANTI JOIN b USING (customer_id, product_id)
QUALIFY rank <= 10
