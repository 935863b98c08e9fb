-- needs: fact_order_item
SELECT date_trunc('month', date_id)::DATE AS month_start, count(*) AS n_items,
       count(DISTINCT order_id) AS n_orders, sum(price) AS revenue,
       count(*) FILTER (order_id IN (SELECT order_id FROM order_payments)) AS n_paid,
       count(review_score) AS n_reviewed
FROM fact_order_item
GROUP BY month_start
