WITH cells AS (
  SELECT 'categories' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(category_id AS VARCHAR) AS category_id, CAST(name AS VARCHAR) AS name, CAST(parent_id AS VARCHAR) AS parent_id, CAST(created_at AS VARCHAR) AS created_at FROM categories) ON COLUMNS(*) INTO NAME "column" VALUE value) UNION ALL
  SELECT 'customers' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(customer_id AS VARCHAR) AS customer_id, CAST(email AS VARCHAR) AS email, CAST(name AS VARCHAR) AS name, CAST(country AS VARCHAR) AS country, CAST(registered_at AS VARCHAR) AS registered_at FROM customers) ON COLUMNS(*) INTO NAME "column" VALUE value) UNION ALL
  SELECT 'products' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(product_id AS VARCHAR) AS product_id, CAST(sku AS VARCHAR) AS sku, CAST(name AS VARCHAR) AS name, CAST(category_id AS VARCHAR) AS category_id, CAST(price AS VARCHAR) AS price, CAST(cost AS VARCHAR) AS cost, CAST(stock AS VARCHAR) AS stock, CAST(active AS VARCHAR) AS active, CAST(created_at AS VARCHAR) AS created_at FROM products) ON COLUMNS(*) INTO NAME "column" VALUE value) UNION ALL
  SELECT 'shop_orders' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(order_id AS VARCHAR) AS order_id, CAST(customer_id AS VARCHAR) AS customer_id, CAST(status AS VARCHAR) AS status, CAST(total AS VARCHAR) AS total, CAST(ordered_at AS VARCHAR) AS ordered_at FROM shop_orders) ON COLUMNS(*) INTO NAME "column" VALUE value) UNION ALL
  SELECT 'order_lines' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(line_id AS VARCHAR) AS line_id, CAST(order_id AS VARCHAR) AS order_id, CAST(product_id AS VARCHAR) AS product_id, CAST(quantity AS VARCHAR) AS quantity, CAST(unit_price AS VARCHAR) AS unit_price FROM order_lines) ON COLUMNS(*) INTO NAME "column" VALUE value) UNION ALL
  SELECT 'payments' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(payment_id AS VARCHAR) AS payment_id, CAST(order_id AS VARCHAR) AS order_id, CAST(amount AS VARCHAR) AS amount, CAST(method AS VARCHAR) AS method, CAST(status AS VARCHAR) AS status, CAST(paid_at AS VARCHAR) AS paid_at FROM payments) ON COLUMNS(*) INTO NAME "column" VALUE value) UNION ALL
  SELECT 'stock_movements' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(movement_id AS VARCHAR) AS movement_id, CAST(product_id AS VARCHAR) AS product_id, CAST(kind AS VARCHAR) AS kind, CAST(quantity AS VARCHAR) AS quantity, CAST(reason AS VARCHAR) AS reason, CAST(order_id AS VARCHAR) AS order_id, CAST(moved_at AS VARCHAR) AS moved_at, CAST(recorded_at AS VARCHAR) AS recorded_at FROM stock_movements) ON COLUMNS(*) INTO NAME "column" VALUE value) UNION ALL
  SELECT 'reviews' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(review_id AS VARCHAR) AS review_id, CAST(product_id AS VARCHAR) AS product_id, CAST(customer_id AS VARCHAR) AS customer_id, CAST(rating AS VARCHAR) AS rating, CAST(comment AS VARCHAR) AS comment, CAST(reviewed_at AS VARCHAR) AS reviewed_at FROM reviews) ON COLUMNS(*) INTO NAME "column" VALUE value) UNION ALL
  SELECT 'status_updates' AS "table", "column", value FROM
    (UNPIVOT (SELECT CAST(update_id AS VARCHAR) AS update_id, CAST(order_id AS VARCHAR) AS order_id, CAST(status AS VARCHAR) AS status, CAST(updated_at AS VARCHAR) AS updated_at, CAST(recorded_at AS VARCHAR) AS recorded_at FROM status_updates) ON COLUMNS(*) INTO NAME "column" VALUE value)
),
sizes AS (
  SELECT 'categories' AS "table", count(*) AS rows FROM categories UNION ALL
  SELECT 'customers' AS "table", count(*) AS rows FROM customers UNION ALL
  SELECT 'products' AS "table", count(*) AS rows FROM products UNION ALL
  SELECT 'shop_orders' AS "table", count(*) AS rows FROM shop_orders UNION ALL
  SELECT 'order_lines' AS "table", count(*) AS rows FROM order_lines UNION ALL
  SELECT 'payments' AS "table", count(*) AS rows FROM payments UNION ALL
  SELECT 'stock_movements' AS "table", count(*) AS rows FROM stock_movements UNION ALL
  SELECT 'reviews' AS "table", count(*) AS rows FROM reviews UNION ALL
  SELECT 'status_updates' AS "table", count(*) AS rows FROM status_updates
),
cols AS (
  SELECT 'categories' AS "table", 'category_id' AS "column" UNION ALL
  SELECT 'categories' AS "table", 'name' AS "column" UNION ALL
  SELECT 'categories' AS "table", 'parent_id' AS "column" UNION ALL
  SELECT 'categories' AS "table", 'created_at' AS "column" UNION ALL
  SELECT 'customers' AS "table", 'customer_id' AS "column" UNION ALL
  SELECT 'customers' AS "table", 'email' AS "column" UNION ALL
  SELECT 'customers' AS "table", 'name' AS "column" UNION ALL
  SELECT 'customers' AS "table", 'country' AS "column" UNION ALL
  SELECT 'customers' AS "table", 'registered_at' AS "column" UNION ALL
  SELECT 'products' AS "table", 'product_id' AS "column" UNION ALL
  SELECT 'products' AS "table", 'sku' AS "column" UNION ALL
  SELECT 'products' AS "table", 'name' AS "column" UNION ALL
  SELECT 'products' AS "table", 'category_id' AS "column" UNION ALL
  SELECT 'products' AS "table", 'price' AS "column" UNION ALL
  SELECT 'products' AS "table", 'cost' AS "column" UNION ALL
  SELECT 'products' AS "table", 'stock' AS "column" UNION ALL
  SELECT 'products' AS "table", 'active' AS "column" UNION ALL
  SELECT 'products' AS "table", 'created_at' AS "column" UNION ALL
  SELECT 'shop_orders' AS "table", 'order_id' AS "column" UNION ALL
  SELECT 'shop_orders' AS "table", 'customer_id' AS "column" UNION ALL
  SELECT 'shop_orders' AS "table", 'status' AS "column" UNION ALL
  SELECT 'shop_orders' AS "table", 'total' AS "column" UNION ALL
  SELECT 'shop_orders' AS "table", 'ordered_at' AS "column" UNION ALL
  SELECT 'order_lines' AS "table", 'line_id' AS "column" UNION ALL
  SELECT 'order_lines' AS "table", 'order_id' AS "column" UNION ALL
  SELECT 'order_lines' AS "table", 'product_id' AS "column" UNION ALL
  SELECT 'order_lines' AS "table", 'quantity' AS "column" UNION ALL
  SELECT 'order_lines' AS "table", 'unit_price' AS "column" UNION ALL
  SELECT 'payments' AS "table", 'payment_id' AS "column" UNION ALL
  SELECT 'payments' AS "table", 'order_id' AS "column" UNION ALL
  SELECT 'payments' AS "table", 'amount' AS "column" UNION ALL
  SELECT 'payments' AS "table", 'method' AS "column" UNION ALL
  SELECT 'payments' AS "table", 'status' AS "column" UNION ALL
  SELECT 'payments' AS "table", 'paid_at' AS "column" UNION ALL
  SELECT 'stock_movements' AS "table", 'movement_id' AS "column" UNION ALL
  SELECT 'stock_movements' AS "table", 'product_id' AS "column" UNION ALL
  SELECT 'stock_movements' AS "table", 'kind' AS "column" UNION ALL
  SELECT 'stock_movements' AS "table", 'quantity' AS "column" UNION ALL
  SELECT 'stock_movements' AS "table", 'reason' AS "column" UNION ALL
  SELECT 'stock_movements' AS "table", 'order_id' AS "column" UNION ALL
  SELECT 'stock_movements' AS "table", 'moved_at' AS "column" UNION ALL
  SELECT 'stock_movements' AS "table", 'recorded_at' AS "column" UNION ALL
  SELECT 'reviews' AS "table", 'review_id' AS "column" UNION ALL
  SELECT 'reviews' AS "table", 'product_id' AS "column" UNION ALL
  SELECT 'reviews' AS "table", 'customer_id' AS "column" UNION ALL
  SELECT 'reviews' AS "table", 'rating' AS "column" UNION ALL
  SELECT 'reviews' AS "table", 'comment' AS "column" UNION ALL
  SELECT 'reviews' AS "table", 'reviewed_at' AS "column" UNION ALL
  SELECT 'status_updates' AS "table", 'update_id' AS "column" UNION ALL
  SELECT 'status_updates' AS "table", 'order_id' AS "column" UNION ALL
  SELECT 'status_updates' AS "table", 'status' AS "column" UNION ALL
  SELECT 'status_updates' AS "table", 'updated_at' AS "column" UNION ALL
  SELECT 'status_updates' AS "table", 'recorded_at' AS "column"
),
per_value AS (SELECT "table", "column", value, count(*) AS n FROM cells GROUP BY ALL),
stats AS (SELECT "table", "column", sum(n) AS nonnull, count(*) AS distinct_values, max(n) AS top
          FROM per_value GROUP BY ALL)
SELECT cols."table", cols."column", CAST(sizes.rows AS BIGINT) AS rows,
       CAST(sizes.rows - coalesce(stats.nonnull, 0) AS BIGINT) AS nulls,
       CAST(coalesce(stats.distinct_values, 0) AS BIGINT) AS "distinct",
       CAST(stats.top AS DOUBLE) / sizes.rows AS top_share
FROM cols JOIN sizes ON cols."table" = sizes."table"
LEFT JOIN stats ON cols."table" = stats."table" AND cols."column" = stats."column"
ORDER BY 1, 2
