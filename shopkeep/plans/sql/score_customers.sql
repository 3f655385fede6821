WITH o AS (SELECT DISTINCT * FROM shop_orders),
     s AS (SELECT order_id, sum(CAST(quantity AS DECIMAL(18,0)) * unit_price) AS amount FROM (SELECT DISTINCT * FROM order_lines) GROUP BY order_id),
     c AS (SELECT o.customer_id, max(ordered_at) AS last_order, count(*) AS orders, CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS spend
           FROM o LEFT JOIN s ON o.order_id = s.order_id
           WHERE o.status <> 'cancelled' AND o.customer_id IN (SELECT customer_id FROM customers) GROUP BY o.customer_id)
SELECT customer_id, last_order, orders, spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency,
       CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS value
FROM c
