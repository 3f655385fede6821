WITH prods AS (SELECT DISTINCT * FROM products), ords AS (SELECT DISTINCT * FROM shop_orders),
     lns AS (SELECT DISTINCT * FROM order_lines), pays AS (SELECT DISTINCT * FROM payments),
     revs AS (SELECT DISTINCT * FROM reviews), movs AS (SELECT DISTINCT * FROM stock_movements),
     cats AS (SELECT DISTINCT * FROM categories),
     counts AS (
       SELECT (SELECT count(*) FROM categories) AS a, (SELECT count(*) FROM products) AS b,
              (SELECT count(*) FROM customers) AS c, (SELECT count(*) FROM shop_orders) AS d,
              (SELECT count(*) FROM order_lines) AS e, (SELECT count(*) FROM payments) AS f,
              (SELECT count(*) FROM stock_movements) AS g, (SELECT count(*) FROM reviews) AS h,
              (SELECT count(*) FROM status_updates) AS i),
     sums AS (SELECT order_id, coalesce(sum(CAST(quantity AS DECIMAL(18,0)) * unit_price), 0) AS s
              FROM lns GROUP BY order_id),
     pspread AS (SELECT category_id, count(*) AS n FROM prods GROUP BY category_id),
     pairs AS (SELECT DISTINCT o.customer_id, l.product_id FROM lns l JOIN ords o ON l.order_id = o.order_id),
     t AS (
       SELECT 'row_counts' AS test,
              (SELECT (a = 0)::INT + (b = 0)::INT + (c = 0)::INT + (d = 0)::INT + (e = 0)::INT
                      + (f = 0)::INT + (g = 0)::INT + (h = 0)::INT + (i = 0)::INT FROM counts) AS violations
       UNION ALL SELECT 'hierarchy', (SELECT count(*) FROM cats WHERE parent_id IS NOT NULL
                                      AND parent_id NOT IN (SELECT category_id FROM cats))
       UNION ALL SELECT 'margin', (SELECT count(*) FROM prods WHERE cost >= price)
       UNION ALL SELECT 'product_spread',
              (SELECT CASE WHEN count(category_id) > 5 AND max(n) < sum(n) THEN 0 ELSE 1 END FROM pspread)
       UNION ALL SELECT 'order_spread',
              (SELECT CASE WHEN count(DISTINCT customer_id) > 100 THEN 0 ELSE 1 END FROM ords)
       UNION ALL SELECT 'totals', (SELECT count(*) FROM ords JOIN sums ON ords.order_id = sums.order_id
                                   WHERE ords.total <> sums.s)
       UNION ALL SELECT 'payments', (SELECT count(*) FROM pays JOIN ords ON pays.order_id = ords.order_id
                                     WHERE ords.status IN ('paid', 'shipped', 'delivered')
                                       AND pays.status IS DISTINCT FROM 'succeeded')
       UNION ALL SELECT 'review_unique', (SELECT count(*) FROM (SELECT product_id, customer_id FROM revs
                                          GROUP BY product_id, customer_id HAVING count(*) > 1))
       UNION ALL SELECT 'review_purchase', (SELECT count(*) FROM revs WHERE NOT EXISTS (
                                            SELECT 1 FROM pairs WHERE pairs.customer_id = revs.customer_id
                                              AND pairs.product_id = revs.product_id))
       UNION ALL SELECT 'ledger', (SELECT CASE WHEN (SELECT count(*) FROM movs WHERE kind = 'out')
                                                    = (SELECT count(*) FROM lns) THEN 0 ELSE 1 END))
SELECT test, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM t
