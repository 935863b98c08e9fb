SELECT *, (epoch_us(order_delivered_customer_date) - epoch_us(order_purchase_timestamp)) / 86400e6
              AS delivery_days
FROM market_orders
WHERE order_status = 'delivered'
