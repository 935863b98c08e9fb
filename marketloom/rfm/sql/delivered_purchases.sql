-- needs: payments_per_order
SELECT customer_unique_id, order_purchase_timestamp::DATE AS bought, coalesce(payment_value, 0) AS paid
FROM market_orders
JOIN customers USING (customer_id)
LEFT JOIN payments_per_order USING (order_id)
WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL
  AND order_id IN (SELECT order_id FROM order_items)
