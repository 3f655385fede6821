WITH l AS (SELECT DISTINCT * FROM order_lines),
     p AS (SELECT DISTINCT * FROM products),
     c AS (SELECT DISTINCT * FROM categories),
     s AS (
       SELECT product_id, CAST(sum(quantity) AS BIGINT) AS units,
              CAST(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS DECIMAL(20,2)) AS revenue
       FROM l GROUP BY product_id)
SELECT c.category_id, c.name AS category, p.product_id, p.name AS product, s.units, s.revenue,
       CAST(rank() OVER (PARTITION BY c.category_id ORDER BY s.revenue DESC NULLS FIRST) AS INTEGER) AS rank
FROM s JOIN p ON s.product_id = p.product_id JOIN c ON p.category_id = c.category_id
