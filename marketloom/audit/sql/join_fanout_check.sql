SELECT *, if(rows_after = rows_before, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'order_items', 'market_orders', (SELECT count(*) FROM order_items), count(*),
           count(DISTINCT order_id) FILTER (matches > 1)
    FROM order_items
    LEFT JOIN (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS matches FROM market_orders)
        USING (order_id)
    UNION ALL
    SELECT 'order_items', 'order_payments', (SELECT count(*) FROM order_items), count(*),
           count(DISTINCT order_id) FILTER (matches > 1)
    FROM order_items
    LEFT JOIN (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS matches FROM order_payments)
        USING (order_id)
    UNION ALL
    SELECT 'order_items', 'order_reviews', (SELECT count(*) FROM order_items), count(*),
           count(DISTINCT order_id) FILTER (matches > 1)
    FROM order_items
    LEFT JOIN (SELECT order_id, count(*) OVER (PARTITION BY order_id) AS matches FROM order_reviews)
        USING (order_id)
    UNION ALL
    SELECT 'products', 'category_translation', (SELECT count(*) FROM products), count(*),
           count(DISTINCT name) FILTER (matches > 1)
    FROM products
    LEFT JOIN (SELECT product_category_name AS name, count(*) OVER (PARTITION BY name) AS matches
               FROM category_translation) ON name = product_category_name
    UNION ALL
    SELECT 'customers', 'geolocation', count(*), coalesce(sum(coalesce(matches, 1)), 0),
           count(DISTINCT zip) FILTER (matches > 1)
    FROM customers
    LEFT JOIN (SELECT geolocation_zip_code_prefix AS zip, count(*) AS matches
               FROM geolocation GROUP BY zip) ON zip = customer_zip_code_prefix
) AS joins(left_table, right_table, rows_before, rows_after, fanout_keys)
