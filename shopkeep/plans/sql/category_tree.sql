WITH RECURSIVE c AS (SELECT DISTINCT category_id, name, parent_id FROM categories),
tree AS (
  SELECT category_id, name, parent_id, 1 AS level, name AS path FROM c WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id, c.name, c.parent_id, t.level + 1, t.path || ' > ' || c.name
  FROM c JOIN tree t ON c.parent_id = t.category_id)
SELECT category_id, name, parent_id, CAST(level AS INTEGER) AS level, path
FROM tree ORDER BY path COLLATE C
