WITH ids AS (SELECT unnest(generate_series(1, (SELECT count(DISTINCT product_id) FROM products))) AS product_id),
     d AS (
       SELECT product_id,
              CAST(floor(CAST(('0x' || substr(md5('42:category:' || CAST(product_id AS VARCHAR)), 1, 8)) AS BIGINT)
                         / 4294967296.0 * 16) AS BIGINT) + 1 AS category_id,
              CAST(CAST(1000 + floor(CAST(('0x' || substr(md5('42:price:' || CAST(product_id AS VARCHAR)), 1, 8)) AS BIGINT)
                         / 4294967296.0 * 49001) AS DECIMAL(12,0)) * 0.01 AS DECIMAL(10,2)) AS price,
              CAST(0.40 + CAST(('0x' || substr(md5('42:margin:' || CAST(product_id AS VARCHAR)), 1, 8)) AS BIGINT)
                         / 4294967296.0 * 0.30 AS DECIMAL(10,8)) AS factor,
              CAST(floor(CAST(('0x' || substr(md5('42:stock:' || CAST(product_id AS VARCHAR)), 1, 8)) AS BIGINT)
                         / 4294967296.0 * 200) AS INTEGER) AS stock,
              CAST(('0x' || substr(md5('42:active:' || CAST(product_id AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0 < 0.9 AS active,
              CAST(floor(CAST(('0x' || substr(md5('42:created:' || CAST(product_id AS VARCHAR)), 1, 8)) AS BIGINT)
                         / 4294967296.0 * 600 * 86400) AS BIGINT) AS offset_s
       FROM ids)
SELECT CAST(product_id AS BIGINT) AS product_id, 'SKU-' || printf('%05d', product_id) AS sku,
       'Product ' || CAST(product_id AS VARCHAR) AS name, category_id, price,
       CAST(round(price * factor, 2) AS DECIMAL(10,2)) AS cost, stock, active,
       TIMESTAMPTZ '2025-01-01 00:00:00+00' - to_seconds(600 * 86400) + to_seconds(offset_s) AS created_at
FROM d
