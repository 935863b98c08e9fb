-- needs: delivered_orders
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date, delivery_days,
       if(delivery_days < 0, 'negative', 'too_long') AS anomaly,
       count(*) OVER (PARTITION BY anomaly) AS anomaly_count,
       round_even((100 * anomaly_count / delivered)::DECIMAL(28, 10), 3) AS pct_of_delivered
FROM (SELECT *, count(*) OVER () AS delivered FROM delivered_orders)
WHERE delivery_days NOT BETWEEN 0 AND 90
