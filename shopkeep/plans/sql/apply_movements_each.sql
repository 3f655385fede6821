WITH RECURSIVE p AS (SELECT DISTINCT * FROM products),
m AS (SELECT DISTINCT * FROM stock_movements),
k AS (
  SELECT m.movement_id, m.product_id, m.kind, m.quantity, CAST(p.stock AS BIGINT) AS opening,
         p.product_id IS NOT NULL AS known,
         row_number() OVER (PARTITION BY m.product_id ORDER BY m.movement_id) AS rn
  FROM m LEFT JOIN p ON m.product_id = p.product_id),
walk AS (
  SELECT movement_id, product_id, rn, known,
         known AND kind IN ('in', 'out') AND quantity > 0 AND (kind = 'in' OR opening - quantity >= 0) AS accepted,
         CASE WHEN NOT known THEN NULL
              WHEN kind = 'in' AND quantity > 0 THEN opening + quantity
              WHEN kind = 'out' AND quantity > 0 AND opening - quantity >= 0 THEN opening - quantity
              ELSE opening END AS balance
  FROM k WHERE rn = 1
  UNION ALL
  SELECT k.movement_id, k.product_id, k.rn, k.known,
         k.known AND k.kind IN ('in', 'out') AND k.quantity > 0 AND (k.kind = 'in' OR w.balance - k.quantity >= 0),
         CASE WHEN NOT k.known THEN NULL
              WHEN k.kind = 'in' AND k.quantity > 0 THEN w.balance + k.quantity
              WHEN k.kind = 'out' AND k.quantity > 0 AND w.balance - k.quantity >= 0 THEN w.balance - k.quantity
              ELSE w.balance END
  FROM walk w JOIN k ON k.product_id = w.product_id AND k.rn = w.rn + 1)
SELECT movement_id, product_id, coalesce(accepted, false) AS accepted, CAST(balance AS BIGINT) AS balance FROM walk
