SELECT category_id, name, CASE WHEN parent_id = 1 THEN NULL ELSE parent_id END AS parent_id, created_at
FROM (SELECT DISTINCT * FROM categories) WHERE category_id <> 1
