SELECT review_id, CAST(row_number() OVER (ORDER BY reviewed_at, review_id) AS BIGINT) AS new_id
FROM (SELECT DISTINCT * FROM reviews)
