-- One name per category.
SELECT id AS category_id, min(category_name) AS category FROM categories GROUP BY id
