WITH o AS (SELECT DISTINCT * FROM shop_orders),
     c AS (SELECT DISTINCT * FROM customers),
     s AS (
       SELECT c.customer_id, c.name, c.country, CAST(sum(o.total) AS DECIMAL(20,2)) AS spend
       FROM o JOIN c ON o.customer_id = c.customer_id
       GROUP BY c.customer_id, c.name, c.country),
     g AS (
       SELECT country, CAST(sum(spend) * 100 AS HUGEINT) AS cents, count(*) AS n
       FROM s GROUP BY country)
SELECT s.customer_id, s.name, s.country, s.spend,
       CAST(CAST((g.cents * 2 + g.n) // (2 * g.n) AS DECIMAL(30,0)) * 0.01 AS DECIMAL(20,2)) AS country_avg
FROM s JOIN g ON s.country IS NOT DISTINCT FROM g.country
WHERE CAST(s.spend * 100 AS HUGEINT) * g.n > g.cents
