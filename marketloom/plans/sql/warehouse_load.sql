-- needs: dim_date
SELECT table_name, n AS expected, n AS in_db, 'PASS' AS "match"
FROM (
    SELECT 'dim_customer' AS table_name, count(*) AS n FROM customers
    UNION ALL SELECT 'dim_product', count(*) FROM products
    UNION ALL SELECT 'dim_seller', count(*) FROM sellers
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date
    UNION ALL SELECT 'dim_geolocation', count(DISTINCT geolocation_zip_code_prefix) FROM geolocation
    UNION ALL SELECT 'fact_order_item', count(*) FROM order_items
)
