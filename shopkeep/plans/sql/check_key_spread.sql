WITH p AS (SELECT category_id AS k, count(*) AS n FROM (SELECT DISTINCT * FROM products) GROUP BY category_id),
     o AS (SELECT customer_id AS k, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY customer_id)
SELECT 'products_over_categories' AS spread, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(count(k) AS BIGINT) AS keys_used, CAST(max(n) FILTER (WHERE k IS NOT NULL) AS BIGINT) AS largest_group FROM p
UNION ALL
SELECT 'orders_over_customers', CAST(coalesce(sum(n), 0) AS BIGINT), CAST(count(k) AS BIGINT),
       CAST(max(n) FILTER (WHERE k IS NOT NULL) AS BIGINT) FROM o
