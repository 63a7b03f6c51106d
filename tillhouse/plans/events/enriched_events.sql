-- uses: event_history, product_facts, category_names
SELECT e.*, p.product_id IS NOT NULL AS known_product, p.price, p.category_id, c.category,
       u.id IS NOT NULL AS registered
FROM event_history e
LEFT JOIN product_facts p ON p.product_id = e.product_id
LEFT JOIN category_names c ON c.category_id = p.category_id
LEFT JOIN users u ON u.id::TEXT = e.user_id
