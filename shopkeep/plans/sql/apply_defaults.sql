SELECT product_id, sku, name, category_id, price, cost, CAST(0 AS INTEGER) AS stock, true AS active,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' AS created_at
FROM (SELECT DISTINCT * FROM products)
