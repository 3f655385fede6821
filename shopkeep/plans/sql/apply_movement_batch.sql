WITH p AS (SELECT DISTINCT * FROM products),
     m AS (SELECT DISTINCT * FROM stock_movements WHERE kind IN ('in', 'out') AND quantity > 0),
     r AS (
       SELECT m.movement_id, m.product_id, CAST(p.stock AS BIGINT) AS opening,
              CAST(p.stock AS BIGINT) + sum(CASE WHEN m.kind = 'in' THEN m.quantity ELSE -m.quantity END)
                OVER (PARTITION BY m.product_id ORDER BY m.movement_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
       FROM m JOIN p ON m.product_id = p.product_id),
     per AS (
       SELECT product_id, any_value(opening) AS opening, arg_max(balance, movement_id) AS closing,
              min(balance) AS lowest, min(movement_id) FILTER (WHERE balance < 0) AS first_overdraw_id
       FROM r GROUP BY product_id)
SELECT product_id, CAST(opening AS BIGINT) AS opening, CAST(closing AS BIGINT) AS closing,
       CAST(lowest AS BIGINT) AS lowest, CAST(first_overdraw_id AS BIGINT) AS first_overdraw_id,
       (SELECT count(first_overdraw_id) = 0 FROM per) AS accepted
FROM per
