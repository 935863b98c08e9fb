SELECT order_id, order_item_id, if(reasons IS NULL, 'loaded', 'quarantined') AS outcome, reasons
FROM (
    SELECT order_id, order_item_id, nullif(concat_ws(',',
        if(customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers),
           'customer_fk', NULL),
        if(order_status = 'delivered' AND order_delivered_customer_date
           NOT BETWEEN order_purchase_timestamp AND order_purchase_timestamp + INTERVAL 90 DAY,
           'delivery_window', NULL),
        if(product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products),
           'product_fk', NULL),
        if(seller_id IS NOT NULL AND seller_id NOT IN (SELECT seller_id FROM sellers),
           'seller_fk', NULL)
    ), '') AS reasons
    FROM order_items LEFT JOIN market_orders USING (order_id)
)
