WITH c AS (
  SELECT customer_id, CAST(count(*) AS BIGINT) AS orders
  FROM (SELECT DISTINCT * FROM shop_orders) GROUP BY customer_id)
SELECT customer_id, orders, CAST(row_number() OVER (ORDER BY orders DESC, customer_id) AS INTEGER) AS rank
FROM c ORDER BY orders DESC, customer_id LIMIT 10
