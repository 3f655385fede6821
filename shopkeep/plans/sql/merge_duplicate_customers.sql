WITH c AS (SELECT DISTINCT * FROM customers),
k AS (SELECT customer_id, CASE WHEN trim(email) <> ''
             THEN first_value(customer_id) OVER (PARTITION BY lower(trim(email)) ORDER BY registered_at, customer_id)
             ELSE customer_id END AS kept_id FROM c),
r AS (SELECT customer_id, row_number() OVER (PARTITION BY product_id, coalesce(kept_id, customer_id) ORDER BY reviewed_at, review_id) AS place
      FROM (SELECT DISTINCT * FROM reviews) LEFT JOIN k USING (customer_id)),
o AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY 1),
left_over AS (SELECT customer_id, count(*) AS n FROM r WHERE place = 1 GROUP BY 1)
SELECT customer_id, kept_id, coalesce(o.n, 0) AS orders, coalesce(left_over.n, 0) AS reviews
FROM k LEFT JOIN o USING (customer_id) LEFT JOIN left_over USING (customer_id)
