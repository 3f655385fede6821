WITH p AS (SELECT DISTINCT * FROM products),
     m AS (SELECT DISTINCT * FROM stock_movements WHERE kind IN ('in', 'out')),
     n AS (SELECT product_id, sum(CASE WHEN kind = 'in' THEN quantity ELSE -quantity END) AS net
           FROM m GROUP BY product_id)
SELECT p.product_id, CAST(coalesce(n.net, p.stock) AS BIGINT) AS stock
FROM p LEFT JOIN n ON p.product_id = n.product_id
WHERE coalesce(n.net, p.stock) < 0
