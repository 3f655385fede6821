WITH p AS (SELECT DISTINCT * FROM products),
     m AS (SELECT DISTINCT * FROM stock_movements WHERE kind IN ('in', 'out')),
     n AS (SELECT m.product_id,
                  CAST(sum(CASE WHEN kind = 'in' THEN quantity ELSE -quantity END) AS BIGINT) AS net
           FROM m JOIN p ON m.product_id = p.product_id GROUP BY m.product_id)
SELECT p.product_id, CAST(coalesce(n.net, p.stock) AS BIGINT) AS stock, n.net,
       coalesce(n.net, p.stock) < 0 AS negative
FROM p LEFT JOIN n ON p.product_id = n.product_id
