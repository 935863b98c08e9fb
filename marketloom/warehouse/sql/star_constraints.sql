-- needs: fact_order_item, dim_date
SELECT *, if(violations = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'customer_pk' AS check_name, count(*) - count(DISTINCT customer_id) AS violations
    FROM customers
    UNION ALL SELECT 'product_pk', count(*) - count(DISTINCT product_id) FROM products
    UNION ALL SELECT 'seller_pk', count(*) - count(DISTINCT seller_id) FROM sellers
    UNION ALL
    SELECT unnest(['line_key', 'order_id_not_null', 'row_count',
                   'customer_fk', 'product_fk', 'seller_fk', 'date_fk']),
           unnest([count(*) - count(DISTINCT (order_id, order_item_id)),
                   count(*) - count(order_id),
                   abs(count(*) - (SELECT count(*) FROM order_items)),
                   count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM customers)),
                   count(product_id) FILTER (product_id NOT IN (SELECT product_id FROM products)),
                   count(seller_id) FILTER (seller_id NOT IN (SELECT seller_id FROM sellers)),
                   count(date_id) FILTER (date_id NOT IN (SELECT date_id FROM dim_date))])
    FROM fact_order_item
)
