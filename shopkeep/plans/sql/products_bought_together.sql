WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines),
     n AS (SELECT product_id, count(*) AS n FROM h GROUP BY 1),
     p AS (SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders
           FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders, orders / a.n AS a_to_b, orders / b.n AS b_to_a,
       orders * (SELECT count(DISTINCT order_id) FROM h) / (a.n * b.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n b ON b.product_id = product_b
