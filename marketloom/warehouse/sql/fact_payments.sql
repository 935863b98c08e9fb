SELECT order_id, customer_id, order_purchase_timestamp::DATE AS date_id, order_status,
       payment_type, payment_installments, payment_value
FROM order_payments LEFT JOIN market_orders USING (order_id)
