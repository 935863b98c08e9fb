SELECT coalesce(product_category_name_english, product_category_name) AS category,
       count(*) AS n_items, 100 * count(*) / (SELECT count(*) FROM order_items) AS pct_of_items
FROM order_items
JOIN products USING (product_id)
LEFT JOIN category_translation USING (product_category_name)
WHERE category IS NOT NULL
GROUP BY category
ORDER BY n_items DESC, category
LIMIT 20
