-- needs: orders_upsert
SELECT order_id, order_item_id, customer_id, order_purchase_timestamp::DATE AS date_id, order_status,
       order_delivered_customer_date::DATE AS delivered_customer_date,
       order_estimated_delivery_date::DATE AS order_estimated_delivery_date
FROM order_items LEFT JOIN orders_upsert USING (order_id)
