SELECT review_id, product_id, customer_id, rating, comment, reviewed_at FROM (
  SELECT *, row_number() OVER (PARTITION BY product_id, customer_id ORDER BY reviewed_at, review_id) AS rn
  FROM (SELECT DISTINCT * FROM reviews)) WHERE rn = 1
