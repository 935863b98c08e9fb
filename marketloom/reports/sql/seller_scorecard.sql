-- needs: fact_order_item
SELECT seller_id, seller_state, count(*) AS n_items, count(DISTINCT order_id) AS n_orders,
       sum(price) AS revenue, count(arrival) AS n_deliveries,
       round((100 * count(*) FILTER (arrival <= order_estimated_delivery_date)
              / nullif(n_deliveries, 0))::DECIMAL(28, 10), 2) AS on_time_pct,
       round(avg(review_score)::DECIMAL(28, 10), 2) AS avg_review
FROM (SELECT *, if(order_status = 'delivered', delivered_customer_date, NULL) AS arrival
      FROM fact_order_item)
JOIN sellers USING (seller_id)
GROUP BY seller_id, seller_state
