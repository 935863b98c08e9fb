-- needs: delivered_orders
SELECT * FROM delivered_orders WHERE delivery_days BETWEEN 0 AND 90
