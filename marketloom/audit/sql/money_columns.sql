SELECT 'order_payments' AS table_name, 'payment_value' AS column_name,
       list(payment_value) AS amounts
FROM order_payments
UNION ALL SELECT 'order_items', 'price', list(price) FROM order_items
UNION ALL SELECT 'order_items', 'freight_value', list(freight_value) FROM order_items
