SELECT dayname(order_purchase_timestamp) AS day_of_week,
       isodow(order_purchase_timestamp) > 5 AS is_weekend,
       count(*) AS n_items, count(DISTINCT order_id) AS n_orders, sum(price) AS revenue
FROM order_items JOIN market_orders USING (order_id)
WHERE order_status = 'delivered' AND price >= 100 AND order_purchase_timestamp IS NOT NULL
GROUP BY ALL
