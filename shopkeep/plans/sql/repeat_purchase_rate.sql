WITH o AS (SELECT customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM shop_orders)
           WHERE status <> 'cancelled' GROUP BY customer_id),
     c AS (SELECT DISTINCT * FROM customers),
     p AS (SELECT c.customer_id, c.country,
                  CAST(date_trunc('month', c.registered_at AT TIME ZONE 'UTC') AS DATE) AS cohort, o.n
           FROM o JOIN c ON o.customer_id = c.customer_id)
SELECT country, cohort, CAST(count(*) AS BIGINT) AS buyers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeaters,
       CAST(count(*) FILTER (WHERE n >= 2) AS DOUBLE) / count(*) AS rate
FROM p GROUP BY country, cohort
