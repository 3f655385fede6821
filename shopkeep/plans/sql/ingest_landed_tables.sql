WITH r AS (
  SELECT 'categories' AS "table",
         (SELECT count(*) FROM categories) AS rows_read,
         (SELECT count(*) FROM categories) - (SELECT count(DISTINCT category_id) FROM categories) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM categories) WHERE category_id IS NULL
         OR name IS NULL
         OR created_at IS NULL
         OR coalesce(length(name) > 100, false)) AS quarantined
  UNION ALL
  SELECT 'customers' AS "table",
         (SELECT count(*) FROM customers) AS rows_read,
         (SELECT count(*) FROM customers) - (SELECT count(DISTINCT customer_id) FROM customers) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM customers) WHERE customer_id IS NULL
         OR email IS NULL
         OR name IS NULL
         OR registered_at IS NULL
         OR coalesce(length(email) > 150, false)
         OR coalesce(length(name) > 150, false)
         OR coalesce(length(country) > 60, false)) AS quarantined
  UNION ALL
  SELECT 'products' AS "table",
         (SELECT count(*) FROM products) AS rows_read,
         (SELECT count(*) FROM products) - (SELECT count(DISTINCT product_id) FROM products) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM products) WHERE product_id IS NULL
         OR sku IS NULL
         OR name IS NULL
         OR category_id IS NULL
         OR price IS NULL
         OR cost IS NULL
         OR stock IS NULL
         OR active IS NULL
         OR created_at IS NULL
         OR coalesce(price < 0, false)
         OR coalesce(cost < 0, false)
         OR coalesce(stock < 0, false)
         OR coalesce(length(sku) > 50, false)
         OR coalesce(length(name) > 200, false)) AS quarantined
  UNION ALL
  SELECT 'shop_orders' AS "table",
         (SELECT count(*) FROM shop_orders) AS rows_read,
         (SELECT count(*) FROM shop_orders) - (SELECT count(DISTINCT order_id) FROM shop_orders) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders) WHERE order_id IS NULL
         OR customer_id IS NULL
         OR status IS NULL
         OR total IS NULL
         OR ordered_at IS NULL
         OR coalesce(total < 0, false)
         OR coalesce(status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'), false)) AS quarantined
  UNION ALL
  SELECT 'order_lines' AS "table",
         (SELECT count(*) FROM order_lines) AS rows_read,
         (SELECT count(*) FROM order_lines) - (SELECT count(DISTINCT line_id) FROM order_lines) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM order_lines) WHERE line_id IS NULL
         OR order_id IS NULL
         OR product_id IS NULL
         OR quantity IS NULL
         OR unit_price IS NULL
         OR coalesce(quantity <= 0, false)
         OR coalesce(unit_price < 0, false)) AS quarantined
  UNION ALL
  SELECT 'payments' AS "table",
         (SELECT count(*) FROM payments) AS rows_read,
         (SELECT count(*) FROM payments) - (SELECT count(DISTINCT payment_id) FROM payments) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM payments) WHERE payment_id IS NULL
         OR order_id IS NULL
         OR amount IS NULL
         OR method IS NULL
         OR status IS NULL
         OR paid_at IS NULL
         OR coalesce(amount < 0, false)
         OR coalesce(status NOT IN ('pending', 'succeeded', 'failed', 'refunded'), false)
         OR coalesce(method NOT IN ('credit_card', 'debit_card', 'pse', 'cash'), false)) AS quarantined
  UNION ALL
  SELECT 'stock_movements' AS "table",
         (SELECT count(*) FROM stock_movements) AS rows_read,
         (SELECT count(*) FROM stock_movements) - (SELECT count(DISTINCT movement_id) FROM stock_movements) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_movements) WHERE movement_id IS NULL
         OR product_id IS NULL
         OR kind IS NULL
         OR quantity IS NULL
         OR moved_at IS NULL
         OR recorded_at IS NULL
         OR coalesce(quantity <= 0, false)
         OR coalesce(kind NOT IN ('in', 'out'), false)
         OR coalesce(length(reason) > 200, false)) AS quarantined
  UNION ALL
  SELECT 'reviews' AS "table",
         (SELECT count(*) FROM reviews) AS rows_read,
         (SELECT count(*) FROM reviews) - (SELECT count(DISTINCT review_id) FROM reviews) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM reviews) WHERE review_id IS NULL
         OR product_id IS NULL
         OR customer_id IS NULL
         OR rating IS NULL
         OR reviewed_at IS NULL
         OR coalesce(rating NOT BETWEEN 1 AND 5, false)) AS quarantined
  UNION ALL
  SELECT 'status_updates' AS "table",
         (SELECT count(*) FROM status_updates) AS rows_read,
         (SELECT count(*) FROM status_updates) - (SELECT count(DISTINCT update_id) FROM status_updates) AS repeated,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM status_updates) WHERE update_id IS NULL
         OR order_id IS NULL
         OR status IS NULL
         OR updated_at IS NULL
         OR recorded_at IS NULL
         OR coalesce(status NOT IN ('pending', 'paid', 'shipped', 'delivered', 'cancelled'), false)) AS quarantined
)
SELECT "table", CAST(rows_read AS BIGINT) AS rows_read, CAST(repeated AS BIGINT) AS repeated,
       CAST(quarantined AS BIGINT) AS quarantined,
       CAST(rows_read - repeated - quarantined AS BIGINT) AS written
FROM r
