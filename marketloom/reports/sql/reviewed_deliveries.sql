-- needs: orders_valid_delivery
SELECT *
FROM orders_valid_delivery
JOIN customers USING (customer_id)
LEFT JOIN (SELECT order_id, avg(review_score) AS score FROM order_reviews GROUP BY ALL)
    USING (order_id)
