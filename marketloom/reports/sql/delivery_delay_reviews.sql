-- needs: reviewed_deliveries
SELECT customer_state,
       order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS is_late,
       count(*) AS n_orders, avg(delivery_days) AS avg_delivery_days,
       count(score) AS n_reviewed, avg(score) AS avg_review_score
FROM reviewed_deliveries
WHERE order_estimated_delivery_date IS NOT NULL
GROUP BY ALL
