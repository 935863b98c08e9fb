-- needs: delivered_orders, key_uniqueness, payment_reconciliation, translation_coverage
SELECT 'null_delivery_date' AS check_name, count(*) AS n_checked,
       count(*) FILTER (order_delivered_customer_date IS NULL) AS n_flagged
FROM market_orders
UNION ALL
SELECT 'null_comment', count(*), count(*) FILTER (review_comment_message IS NULL) FROM order_reviews
UNION ALL
SELECT 'duplicate_keys', sum(n_rows), sum(duplicates)
FROM key_uniqueness WHERE table_name IN ('market_orders', 'customers', 'order_items')
UNION ALL
SELECT 'negative_delivery', count(*), count(*) FILTER (delivery_days < 0) FROM delivered_orders
UNION ALL
SELECT 'long_delivery', count(*), count(*) FILTER (delivery_days > 90) FROM delivered_orders
UNION ALL
SELECT 'payment_mismatch', count(*), count(*) FILTER (is_mismatch) FROM payment_reconciliation
UNION ALL
SELECT 'extra_zip_points', count(*), count(*) - count(DISTINCT geolocation_zip_code_prefix)
FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL
UNION ALL
SELECT 'untranslated_category', count(DISTINCT product_category_name),
       (SELECT count(*) FROM translation_coverage)
FROM products
