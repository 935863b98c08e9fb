SELECT *, n_rows - n_distinct AS duplicates, if(duplicates = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'market_orders', 'order_id', count(*), count(DISTINCT order_id) FROM market_orders
    UNION ALL SELECT 'customers', 'customer_id', count(*), count(DISTINCT customer_id) FROM customers
    UNION ALL
    SELECT 'order_items', '(order_id, order_item_id)', count(*),
           count(DISTINCT (order_id, order_item_id))
    FROM order_items
    UNION ALL
    SELECT 'order_payments', 'order_id', count(*), count(DISTINCT order_id) FROM order_payments
    UNION ALL
    SELECT 'order_reviews', 'order_id', count(*), count(DISTINCT order_id) FROM order_reviews
) AS counted(table_name, key_name, n_rows, n_distinct)
