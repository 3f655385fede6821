WITH RECURSIVE c AS (SELECT DISTINCT category_id, name, parent_id FROM categories),
tree AS (
  SELECT category_id, 1 AS level, name AS path, [category_id] AS ancestors FROM c WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, t.level + 1, t.path || ' > ' || c.name, list_append(t.ancestors, c.category_id)
  FROM c JOIN tree t ON c.parent_id = t.category_id),
l AS (SELECT DISTINCT * FROM order_lines),
p AS (SELECT DISTINCT * FROM products),
per_cat AS (
  SELECT p.category_id, sum(CAST(l.quantity AS DECIMAL(18,0)) * l.unit_price) AS revenue,
         sum(l.quantity) AS units
  FROM l JOIN p ON l.product_id = p.product_id GROUP BY p.category_id),
pairs AS (SELECT category_id AS member, unnest(ancestors) AS ancestor FROM tree),
rolled AS (
  SELECT pairs.ancestor, sum(per_cat.revenue) AS total_revenue, sum(per_cat.units) AS units
  FROM per_cat JOIN pairs ON per_cat.category_id = pairs.member GROUP BY pairs.ancestor)
SELECT t.category_id, t.path, CAST(t.level AS INTEGER) AS level,
       CAST(coalesce(pc.revenue, 0) AS DECIMAL(20,2)) AS own_revenue,
       CAST(coalesce(r.total_revenue, 0) AS DECIMAL(20,2)) AS total_revenue,
       CAST(coalesce(r.units, 0) AS BIGINT) AS units
FROM tree t LEFT JOIN per_cat pc ON pc.category_id = t.category_id
LEFT JOIN rolled r ON r.ancestor = t.category_id
