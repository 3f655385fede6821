WITH RECURSIVE c AS (SELECT DISTINCT category_id, parent_id FROM categories),
tree AS (
  SELECT category_id FROM c WHERE parent_id IS NULL
  UNION ALL
  SELECT c.category_id FROM c JOIN tree t ON c.parent_id = t.category_id),
dangling AS (
  SELECT category_id FROM c
  WHERE parent_id IS NOT NULL AND parent_id NOT IN (SELECT category_id FROM c))
SELECT category_id, 'dangling' AS issue FROM dangling
UNION ALL
SELECT category_id, 'unreachable' FROM c
WHERE category_id NOT IN (SELECT category_id FROM tree)
  AND category_id NOT IN (SELECT category_id FROM dangling)
