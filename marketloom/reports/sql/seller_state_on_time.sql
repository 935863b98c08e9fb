-- needs: fact_order_item
SELECT seller_state, count(*) AS n_deliveries,
       count(*) FILTER (delivered_customer_date <= order_estimated_delivery_date) AS n_on_time,
       round((100 * n_on_time / n_deliveries)::DECIMAL(28, 10), 2) AS on_time_delivery_pct
FROM fact_order_item JOIN sellers USING (seller_id)
WHERE order_status = 'delivered' AND delivered_customer_date IS NOT NULL
GROUP BY seller_state
