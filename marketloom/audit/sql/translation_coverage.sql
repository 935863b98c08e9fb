SELECT product_category_name, count(*) AS n_products,
       (SELECT count(DISTINCT product_category_name) FROM products) AS n_categories,
       (SELECT count(DISTINCT product_category_name) FROM category_translation) AS n_translations
FROM products ANTI JOIN category_translation USING (product_category_name)
WHERE product_category_name IS NOT NULL
GROUP BY product_category_name
