-- needs: delivered_orders
SELECT (SELECT round(avg(review_score)::DECIMAL(28, 10), 2) FROM order_reviews) AS avg_review_score,
       (SELECT 100 * count(*) FROM market_orders
        WHERE order_delivered_customer_date <= order_estimated_delivery_date)
           / nullif(count(*), 0) AS on_time_pct,
       round(avg(delivery_days)::DECIMAL(28, 10), 2) AS avg_delivery_days
FROM delivered_orders
