-- needs: fact_order_item
SELECT count(DISTINCT order_id) AS total_orders, sum(payment_value) AS total_revenue,
       total_revenue / total_orders AS aov, count(DISTINCT customer_id) AS active_customers,
       avg(review_score) AS avg_review_score
FROM fact_order_item
