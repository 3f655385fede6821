SELECT * FROM (SELECT DISTINCT * FROM stock_movements)
WHERE kind IN ('in', 'out') AND quantity > 0 AND coalesce(length(reason) <= 200, true)
  AND movement_id IS NOT NULL AND product_id IS NOT NULL AND moved_at IS NOT NULL AND recorded_at IS NOT NULL
