-- needs: payments_per_order, reviews_per_order
SELECT order_id, order_item_id, customer_id, product_id, seller_id,
       order_purchase_timestamp::DATE AS date_id, price, freight_value,
       payment_value, payment_type, payment_installments, review_score, order_status,
       order_delivered_customer_date::DATE AS delivered_customer_date,
       order_estimated_delivery_date::DATE AS order_estimated_delivery_date
FROM order_items
LEFT JOIN market_orders USING (order_id)
LEFT JOIN payments_per_order USING (order_id)
LEFT JOIN reviews_per_order USING (order_id)
