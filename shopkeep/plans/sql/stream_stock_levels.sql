SELECT product_id, CAST(sum(CASE WHEN kind = 'in' THEN quantity ELSE -quantity END) AS BIGINT) AS net
FROM (SELECT DISTINCT * FROM stock_movements) WHERE kind IN ('in', 'out') GROUP BY product_id
