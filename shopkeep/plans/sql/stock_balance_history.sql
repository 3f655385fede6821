WITH m AS (SELECT DISTINCT * FROM stock_movements WHERE kind IN ('in', 'out')),
     d AS (SELECT movement_id, product_id, moved_at,
                  CAST(CASE WHEN kind = 'in' THEN quantity ELSE -quantity END AS BIGINT) AS delta FROM m)
SELECT movement_id, product_id, moved_at, delta,
       CAST(sum(delta) OVER (PARTITION BY product_id ORDER BY moved_at, movement_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM d
