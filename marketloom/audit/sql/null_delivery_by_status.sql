SELECT order_status, count(*) AS n_orders
FROM market_orders
WHERE order_delivered_customer_date IS NULL AND order_status IS NOT NULL
GROUP BY ALL
